"""Allowing and blocking URLs by rules and by a block list, with built-in functions only."""

from collections.abc import Sequence
from functools import reduce
from operator import and_
from string import ascii_lowercase, ascii_uppercase, whitespace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocklane.errors import InvalidOptionError
from stocklane.sources.scratch import materialize_to_parquet

ALLOW, BLOCK = "allow", "block"

BITS_PER_URL = 16
MAX_BLOCKS = 1 << 20
"""Bounds the broadcast filter at 64 MB of bits. A longer list sends more URLs to the exact join, and no more."""

_WORDS_PER_BLOCK = 8
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_ENCODING_TOKEN_PATTERN = r"%[0-9A-Fa-f]{2}|[^!-~]++|[!-$&-~]++|%"
# The escapes of letters, digits, "-", ".", "_" and "~", which mean the same as the characters (RFC 3986).
_UNRESERVED_ESCAPE_PATTERN = r"(?i)^%(3[0-9]|[46][1-9a-f]|[57][0-9a]|2[de]|5f|7e)"
# Query parameters that only track where a visitor came from.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_[a-z]+|fbclid|gclid|msclkid|ref)(=|$)"


class UrlRule(NamedTuple):
    """A verdict for a host and all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A to Z lower-cased; empty if there is none."""
    return F.translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty if there is no host."""
    return _extract_url_part(url, 2)


def canonical_url(url: Column) -> Column:
    """One spelling for the URLs of one page, or null without a host.

    It has no scheme, user, ``www.``, default port, index page, trailing or doubled slash, tracking parameter or
    fragment, and no white space around it. The other parameters are sorted, ``.`` and ``..`` are resolved, and
    percent escapes have one spelling. An escaped delimiter, such as ``%2F``, stays apart from the delimiter.
    """
    url = F.btrim(url, F.lit(whitespace))
    host = F.regexp_replace(url_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?$", "")
    path = _remove_dot_segments(
        _normalise_percent_encoding(F.regexp_replace(url_path(url), "/+", "/"))
    )
    path = F.regexp_replace(path, r"/(index\.html?)?$", "")
    parameters = F.filter(
        F.split(_normalise_percent_encoding(_extract_url_part(url, 3)), "&"),
        lambda one: (one != "") & ~one.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = F.nullif(F.array_join(F.array_sort(parameters), "&"), F.lit(""))
    return F.when(host != "", F.concat_ws("?", F.concat(host, path), query))


class BlockedBloomFilter:
    """A Bloom filter that keeps all bits of a value in one block of 512 (Putze, Sanders and Singler, 2007).

    A block is one row of eight words, so that a probe is a single lookup, and a value sets one bit in each word.
    """

    def __init__(self, values: DataFrame, n_blocks: int):
        self._n_blocks = n_blocks
        value = values[values.columns[0]]
        words = F.array(*(F.bit_or(bit) for bit in self._bits(value)))
        self._blocks = materialize_to_parquet(
            values.groupBy(self._block(value).alias("_block")).agg(
                words.alias("_words")
            )
        )

    def probe(self, rows: DataFrame, value: Column, name: str) -> DataFrame:
        """Add a column that is true for every value in the filter and for a few others, and false for null."""
        met = rows.join(
            F.broadcast(self._blocks), self._block(value) == F.col("_block"), "left"
        )
        is_set = (
            F.col("_words")[word].bitwiseAND(bit) != 0
            for word, bit in enumerate(self._bits(value))
        )
        is_possible = reduce(
            and_, is_set, value.isNotNull() & F.col("_words").isNotNull()
        )
        return met.withColumn(name, is_possible).drop("_block", "_words")

    def _block(self, value: Column) -> Column:
        return F.pmod(F.xxhash64(F.lit("block"), value), F.lit(self._n_blocks))

    def _bits(self, value: Column) -> list[Column]:
        places = (
            F.shiftright(F.xxhash64(value), 6 * word).bitwiseAND(63)
            for word in range(_WORDS_PER_BLOCK)
        )
        return [
            F.call_function("shiftleft", F.lit(1).cast("long"), place.cast("int"))
            for place in places
        ]


def classify_urls(
    pages: DataFrame,
    block_list: DataFrame,
    rules: Sequence[UrlRule] = (),
    bits_per_url: int = BITS_PER_URL,
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Give every row of ``pages`` a verdict on its ``url``.

    The longest rule that fits decides, and of equally long ones the first. Without a rule, a page is blocked if
    ``block_list`` has a ``url`` with the same canonical form. A blocked Bloom filter clears most pages where they
    are read. Only its possible hits are shuffled into an exact hash join, which removes the false positives.

    Adds ``host``, ``path``, ``rule`` (its name, or null), ``listed`` and ``verdict``, replacing columns of the same
    name. A null or empty URL, or one without ``://``, has an empty host and path and is allowed. Repeated pages stay
    repeated; repeats and nulls in the list change nothing. Either table may be empty, and URLs of any length.
    """
    if (
        any(rule.verdict not in (ALLOW, BLOCK) for rule in rules)
        or min(bits_per_url, max_blocks) < 1
    ):
        raise InvalidOptionError(
            "a rule must allow or block, and the filter's sizes must be positive"
        )
    canonical = canonical_url(F.col("url")).alias("canonical")
    listed = materialize_to_parquet(block_list.select(canonical).distinct().dropna())
    bloom = BlockedBloomFilter(
        listed,
        min(listed.count() * bits_per_url // (64 * _WORDS_PER_BLOCK) + 1, max_blocks),
    )

    # A generator keeps the optimizer from working out the canonical form anew for every bit of the probe.
    named = pages.select(
        F.struct("*").alias("row"), F.explode(F.array(canonical)).alias("canonical")
    )
    probed = bloom.probe(named, F.col("canonical"), "is_possible")
    cleared = probed.filter("NOT is_possible").select(
        "row", F.lit(False).alias("listed")
    )
    entries = listed.withColumn("entry", F.lit(True)).hint("shuffle_hash")
    checked = probed.filter("is_possible").join(entries, "canonical", "left")
    rows = cleared.union(checked.select("row", F.col("entry").isNotNull()))

    rows = rows.select(
        F.col("row").withField("listed", F.col("listed")).alias("row")
    ).select("row.*")
    rows = rows.withColumns(
        {"host": url_host(F.col("url")), "path": url_path(F.col("url"))}
    )
    name = F.lit(None).cast("string")
    verdict = F.when(F.col("listed"), BLOCK).otherwise(ALLOW)
    by_length = sorted(rules, key=lambda rule: -len(rule.name))
    return rows.withColumns(
        {
            "rule": F.coalesce(
                *(F.when(_matches_rule(rule), rule.name) for rule in by_length), name
            ),
            "verdict": F.coalesce(
                *(F.when(_matches_rule(rule), rule.verdict) for rule in by_length),
                verdict,
            ),
        }
    )


def _matches_rule(rule: UrlRule) -> Column:
    host = F.col("host")
    return ((host == rule.host) | host.endswith(f".{rule.host}")) & F.col(
        "path"
    ).startswith(rule.path)


def _normalise_percent_encoding(text: Column) -> Column:
    """The text without needless escapes, with the others in upper case, and with all but visible ASCII escaped."""

    def respelled(piece: Column) -> Column:
        return (
            F.when(piece.rlike(_UNRESERVED_ESCAPE_PATTERN), F.url_decode(piece))
            .when(piece.startswith("%"), F.upper(piece))
            .when(piece.rlike("^[!-~]"), piece)
            .otherwise(F.regexp_replace(F.hex(piece), "(..)", "%$1"))
        )

    pieces = F.transform(
        F.regexp_extract_all(text, F.lit(_ENCODING_TOKEN_PATTERN), 0), respelled
    )
    return F.when(text.rlike("%|[^!-~]"), F.array_join(pieces, "")).otherwise(text)


def _remove_dot_segments(path: Column) -> Column:
    """The path read from its end, where each ``..`` cancels the next name. Above the root there is none to cancel."""

    def state(pending: Column, rest: Column) -> Column:
        return F.struct(pending.alias("pending"), rest.alias("rest"))

    def step(so_far: Column, segment: Column) -> Column:
        return (
            F.when(segment.isin("", "."), so_far)
            .when(segment == "..", state(so_far.pending + 1, so_far.rest))
            .when(so_far.pending > 0, state(so_far.pending - 1, so_far.rest))
            .otherwise(state(F.lit(0), F.concat(F.lit("/"), segment, so_far.rest)))
        )

    resolved = F.aggregate(
        F.reverse(F.split(path, "/")), state(F.lit(0), F.lit("")), step
    ).rest
    return F.when(path.rlike(r"/\.\.?(/|$)"), resolved).otherwise(path)


def _extract_url_part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PARTS_PATTERN, group), F.lit(""))
