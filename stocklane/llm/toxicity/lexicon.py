"""Toxicity lexicons: a built-in word list and terms learned from labelled documents."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocklane.llm.documents import make_sliced_arrow_udf
from stocklane.llm.toxicity.words import TokenizedTexts
from stocklane.sources.scratch import materialize_to_parquet

# Common insults and profanity in English, German, French and Spanish.
INSULTS = """
    asshole bastard bitch clown creep cretin disgusting dumb dumbass fool fuck fucking idiot idiots imbecile jerk
    loser losers moron morons pathetic scum scumbag shit slut stupid trash ugly useless whore worthless
    abschaum arschloch blödmann depp dummkopf mistkerl scheiße schlampe trottel vollidiot
    abruti connard connasse crétin imbécile merde ordure salaud salope
    cabrón estúpido gilipollas idiota imbécil mierda pendejo puta
""".split()

# Second-person pronouns in the same languages.
SECOND_PERSON_PRONOUNS = """
    you your yours yourself yourselves you're u ur
    du dich dir dein deine euch euer
    tu toi ton ta tes vous votre
    tú te ti tus usted ustedes vosotros
""".split()

_MIN_PRECISION = 0.6
_PRIOR_DOCUMENTS = 5
_TERMS_PER_DOCUMENT = 5


class Term(NamedTuple):
    """A word or stem, its smoothed precision for the toxic label, and whether it ranks first in any toxic document."""

    text: str
    strength: float
    is_leading: bool


def learn_lexicons(sample: DataFrame, n_folds: int) -> list[list[Term]]:
    """Learn one lexicon per held-out fold, followed by one from the full sample.

    ``sample`` has the columns ``key``, ``fold``, ``label`` and ``text``. Most rare words in a toxic document occur
    nowhere else and correlate with the label by chance, so each toxic document contributes only its top terms by
    strength. This also bounds the lexicon size by the sample size.
    """
    terms = make_sliced_arrow_udf(_distinct_terms, "array<string>")(F.col("text"))
    doc_terms = materialize_to_parquet(
        sample.select("key", "fold", "label", terms.alias("terms"))
    )
    occurrences = doc_terms.select(
        "key", "fold", "label", F.explode("terms").alias("term")
    )

    is_toxic = F.col("label") == 1
    train_filters = [
        F.col("fold") != held_out_fold for held_out_fold in range(n_folds + 1)
    ]
    count_exprs = (
        F.struct(
            F.count_if(is_train & is_toxic).alias("toxic"),
            F.count_if(is_train).alias("all"),
        )
        for is_train in train_filters
    )
    term_counts = occurrences.groupBy("term").agg(F.array(*count_exprs).alias("counts"))
    term_counts = term_counts.select(
        "term", F.posexplode("counts").alias("left_out", "documents")
    )
    toxic_count = F.col("documents.toxic")
    total_count = F.col("documents.all")
    candidates = term_counts.filter(
        (toxic_count >= 2) & (toxic_count >= _MIN_PRECISION * total_count)
    )
    candidates = candidates.select(
        "term",
        "left_out",
        (toxic_count / (total_count + _PRIOR_DOCUMENTS)).alias("strength"),
    )

    rank = F.row_number().over(
        Window.partitionBy("left_out", "key").orderBy(F.desc("strength"), "term")
    )
    top_terms = (
        occurrences.filter(is_toxic)
        .join(materialize_to_parquet(candidates), "term")
        .filter("fold != left_out")
    )
    top_terms = top_terms.withColumn("rank", rank).filter(
        F.col("rank") <= _TERMS_PER_DOCUMENT
    )
    lexicons: list[list[Term]] = [[] for _ in train_filters]
    for held_out_fold, *term_fields in sorted(
        top_terms.groupBy("left_out", "term", "strength")
        .agg(F.min("rank") == 1)
        .collect()
    ):
        lexicons[held_out_fold].append(Term(*term_fields))
    return lexicons


def _distinct_terms(texts: pa.Array) -> pa.ListArray:
    tokens = TokenizedTexts(texts, known=INSULTS)
    encoded = pa.concat_arrays(tokens.terms).dictionary_encode()
    stride = len(encoded.dictionary) + 1
    vocab_term_ids = encoded.indices.to_numpy().reshape(len(tokens.terms), -1)
    row_term_keys = np.sort(
        (vocab_term_ids[:, tokens.spelling] + tokens.row * stride).ravel()
    )
    row_ids, term_ids = np.divmod(
        row_term_keys[np.diff(row_term_keys, prepend=-1) > 0], stride
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(row_ids, np.arange(len(texts) + 1)),
        encoded.dictionary.take(term_ids),
    )
