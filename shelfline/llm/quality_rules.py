"""Quality rules on documents, and on lines that recur across the documents of a host.

A line that stands in a large share of one host's documents is page furniture. Such
lines are found by hashing normalised lines and counting distinct documents
per host; they are taken out, and a document of which too little is left is
rejected, as is one that fails the rules on its own text.

Defined cases: a null text has no words and fails; a null host is a host of its
own; repeated rows count as documents of their own; an empty table gives an
empty result; other columns are ignored by the counts and kept by ``judge_lines``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.session import durable

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_HOST_DOCS = 10  # a line in fewer of a host's documents is never furniture
HOST_SHARE = 0.05  # ... nor one in a smaller share of them
MAX_REMOVED_SHARE = 0.5
BROADCAST_LINES = 2_000_000  # hashes of eight bytes

_SPACES = " \t\n\x0b\x0c\r"


def text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of each text.

    n_repeat_words counts the words inside three-word windows that occur more
    than once. Windows first meet by sorting plain numbers, which hold a hash and the
    window's position. Only those whose hash occurs again are compared word by word.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    trimmed = F.btrim(body, F.lit(_SPACES))
    lines = F.filter(F.split(body, "\n"), lambda line: F.btrim(line, F.lit(_SPACES)) != "")
    return (
        docs.withColumn("_words", F.when(trimmed == "", F.array().cast("array<string>"))
                        .otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+")))
        .withColumn("_lines", lines)
        .withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("word_chars", F.length(F.translate(body, _SPACES, "")).cast("long"))
        .withColumn("n_symbols", (F.length(body) - F.length(F.translate(body, "#*$%&|<>", ""))).cast("long"))
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
        .withColumn("_bits", F.length(F.bin("n_words")))
        .withColumn("_keys", F.expr(
            "sort_array(transform(slice(_words, 1, greatest(size(_words) - 2, 0)), (word, i) -> "
            "shiftleft(xxhash64(word, get(_words, i + 1), get(_words, i + 2)), _bits) | i))"))
        .withColumn("_windows", F.expr(
            "sort_array(transform(filter(_keys, (key, i) -> "
            "shiftright(key, _bits) = shiftright(get(_keys, i - 1), _bits) or "
            "shiftright(key, _bits) = shiftright(get(_keys, i + 1), _bits)), "
            "key -> named_struct('words', slice(_words, int(key & (shiftleft(1L, _bits) - 1)) + 1, 3), "
            "'place', key & (shiftleft(1L, _bits) - 1))))"))
        .withColumn("_places", F.expr(
            "sort_array(transform(filter(_windows, (window, i) -> window.words = get(_windows, i - 1).words "
            "or window.words = get(_windows, i + 1).words), window -> window.place))"))
        .withColumn("n_repeat_words", F.expr(
            "aggregate(transform(_places, (place, i) -> "
            "least(3L, coalesce(get(_places, i + 1) - place, 3L))), 0L, (sum, n) -> sum + n)"))
        .drop("_words", "_lines", "_bits", "_keys", "_windows", "_places"))


def _line_hashes(text: Column) -> Column:
    """Hashes of the lines that hold a word, with case, digits and outer white space made equal."""
    plain = F.translate(F.lower(F.coalesce(text, F.lit(""))), "123456789", "000000000")
    lines = F.transform(F.split(plain, "\n"), lambda line: F.btrim(line, F.lit(_SPACES)))
    return F.transform(lines, lambda line: F.when(line != "", F.xxhash64(line)))


def host_furniture(docs: DataFrame, host: str = "source", text: str = "text") -> DataFrame:
    """Per host, the hashes of the lines that stand in too many of its documents.

    A line counts from MIN_HOST_DOCS documents and HOST_SHARE of the host's
    documents on, so a host has at most 1 / HOST_SHARE times as many such
    lines as its documents have on average, however large it is.
    """
    own = docs.select(F.col(host).alias("host"), F.array_distinct(
        F.array_compact(_line_hashes(F.col(text)))).alias("lines"))
    sizes = own.groupBy("host").agg(F.count(F.lit(1)).alias("n_docs"))
    counted = (own.select("host", F.explode("lines").alias("line")).groupBy("host", "line")
               .agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= MIN_HOST_DOCS))
    return (counted.alias("c").join(sizes.alias("s"), F.col("c.host").eqNullSafe(F.col("s.host")))
            .filter(F.col("n") >= HOST_SHARE * F.col("n_docs"))
            .groupBy("c.host").agg(F.collect_list("line").alias("furniture")))


def judge_lines(docs: DataFrame, host: str = "source", text: str = "text") -> DataFrame:
    """Add removed_share, the share of characters in lines that are their host's furniture, and text_left without them."""
    furniture = durable(host_furniture(docs, host, text))
    held = furniture.agg(F.sum(F.size("furniture"))).first()[0] or 0
    side = F.broadcast(furniture) if held <= BROADCAST_LINES else furniture
    judged = (docs.withColumn("_hashes", _line_hashes(F.col(text)))
              .withColumn("_lengths", F.transform(F.split(F.coalesce(F.col(text), F.lit("")), "\n"), F.length))
              .join(side.withColumnRenamed("host", "_host").withColumnRenamed("furniture", "_furniture"),
                    F.col(host).eqNullSafe(F.col("_host")), "left")
              .withColumn("_found", F.array_intersect("_hashes", "_furniture")))
    removed = F.expr("aggregate(zip_with(_hashes, _lengths, (hash, length) -> "
                     "if(array_contains(_found, hash), length, 0)), 0L, (sum, n) -> sum + n)")
    return (judged.withColumn("removed_share", F.when(F.size("_found") > 0, F.coalesce(removed, F.lit(0))
                                                      / F.length(text)).otherwise(0.0))
            .withColumn("text_left", F.when(F.size("_found") > 0, without_furniture(F.col(text), F.col("_found")))
                        .otherwise(F.col(text)))
            .drop("_hashes", "_lengths", "_host", "_furniture", "_found"))


def without_furniture(text: Column, furniture: Column) -> Column:
    """``text`` without the lines whose hashes are in ``furniture``."""
    kept = F.filter(F.arrays_zip(F.split(text, "\n").alias("line"), _line_hashes(text).alias("hash")),
                    lambda row: ~F.coalesce(F.array_contains(furniture, row["hash"]), F.lit(False)))
    return F.array_join(F.transform(kept, lambda row: row["line"]), "\n")


def quality_verdicts(docs: DataFrame, host: str = "source") -> DataFrame:
    """The counts of every document, base_failed, whether it is kept, and its text without its host's furniture."""
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
    narrow = docs.select("doc_id", F.col(host).alias("host"), "text")
    return (text_counts(judge_lines(narrow, "host")).withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (F.col("removed_share") <= MAX_REMOVED_SHARE))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept", "removed_share", F.col("text_left").alias("text")))
