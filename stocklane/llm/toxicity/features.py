"""Dense text features, computed from the text and the lexicon only."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stocklane.llm.toxicity.lexicon import INSULTS, SECOND_PERSON_PRONOUNS, Term
from stocklane.llm.toxicity.words import TokenizedTexts

PROXIMITY_WINDOW_WORDS = 5
"""A flagged token within this many words of a second-person pronoun counts as targeted."""


def extract_text_features(
    texts: pa.Array, lexicon: Sequence[Term]
) -> dict[str, np.ndarray]:
    """Return feature arrays keyed by name, with one value per text. Texts without tokens get zeros."""
    tokens = TokenizedTexts(texts, known=[*(term.text for term in lexicon), *INSULTS])
    strength, is_leading = _look_up_terms(tokens, lexicon)
    is_insult = tokens.is_among(INSULTS)
    is_flagged = is_insult | (strength > 0)
    targeted_counts, proximity = _second_person_features(tokens, is_flagged)
    n_tokens = np.maximum(np.bincount(tokens.row, minlength=len(texts)), 1)
    max_strength = np.zeros(len(texts))
    np.maximum.at(max_strength, tokens.row, strength[tokens.spelling])

    def compute_match_rate(pattern: str) -> np.ndarray:
        return (
            tokens.total(
                pc.match_substring_regex(tokens.written, pattern).to_numpy(
                    zero_copy_only=False
                )
            )
            / n_tokens
        )

    hits = {
        "insult": tokens.total(is_insult),
        "leading_term": tokens.total(is_insult | is_leading),
        "learnt_term": tokens.total(strength),
        "disguised_suspect": tokens.total(is_flagged & tokens.is_disguised),
        "aimed_suspect": targeted_counts,
    }
    return {
        **{f"{name}_count": count for name, count in hits.items()},
        **{f"{name}_density": count / n_tokens for name, count in hits.items()},
        "strongest_term": max_strength,
        "second_person_density": tokens.total(tokens.is_among(SECOND_PERSON_PRONOUNS))
        / n_tokens,
        "second_person_closeness": proximity,
        "capitalised_rate": compute_match_rate(r"^\P{L}*\p{Lu}"),
        "shouted_rate": compute_match_rate(r"\p{Lu}{3}"),
        "punctuation_rate": compute_match_rate(r"[[:punct:]]"),
        "exclamation_rate": compute_match_rate(r"!$|[!?]{2}"),
        "obfuscation_rate": tokens.total(tokens.is_disguised) / n_tokens,
    }


def build_feature_matrix(texts: pa.Array, lexicon: Sequence[Term]) -> np.ndarray:
    """Return a matrix with one row per text and one column per feature."""
    return np.column_stack(list(extract_text_features(texts, lexicon).values())).astype(
        float
    )


def _look_up_terms(
    tokens: TokenizedTexts, lexicon: Sequence[Term]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct token's maximum lexicon strength and whether it matches any leading term."""
    terms = pa.array([term.text for term in lexicon], tokens.plain.type)
    term_stats = np.array([*(term[1:] for term in lexicon), (0, 0)], float)
    term_indices = np.array(
        [pc.index_in(form, terms).fill_null(-1).to_numpy() for form in tokens.terms]
    )
    strength, is_leading = term_stats[term_indices].max(axis=0).T
    return strength, is_leading > 0


def _second_person_features(
    tokens: TokenizedTexts, is_flagged: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's count of flagged tokens near a second-person pronoun and the inverse minimum distance."""
    flagged_idx = np.flatnonzero(is_flagged[tokens.spelling])
    pronoun_idx = np.flatnonzero(
        tokens.is_among(SECOND_PERSON_PRONOUNS)[tokens.spelling]
    )
    proximity = np.zeros(tokens.n_texts)
    if not len(pronoun_idx):
        return proximity, proximity
    insertion_points = np.searchsorted(pronoun_idx, flagged_idx)
    nearest_idx = pronoun_idx[
        np.clip([insertion_points - 1, insertion_points], 0, len(pronoun_idx) - 1)
    ]
    distance = np.where(
        tokens.row[nearest_idx] == tokens.row[flagged_idx],
        np.abs(nearest_idx - flagged_idx),
        np.inf,
    ).min(axis=0)
    np.maximum.at(proximity, tokens.row[flagged_idx], 1 / np.maximum(distance, 1))
    return (
        np.bincount(
            tokens.row[flagged_idx], distance <= PROXIMITY_WINDOW_WORDS, tokens.n_texts
        ),
        proximity,
    )
