"""Document fingerprints by winnowing, in built-in functions only.

Each run of k tokens gets a hash; of every w hashes in a row the smallest is
kept, of equal ones the rightmost, together with its place. Two texts that have
k + w - 1 tokens in a row in common therefore have a kept hash in common.
Tokens are words in texts of any length, so a short text and a longer one that
holds it can be compared. In scripts written without spaces each character is one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from castbook.llm.common import table

SPACE = r" \t\n\x0B\f\r"
#: Thai, Lao, Burmese, Khmer, Japanese and Chinese characters.
UNSPACED = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"
TOKEN = f"[^{SPACE}{UNSPACED}]+|[{UNSPACED}]"
#: Neighbouring documents are looked up within this many ranges of ids.
RANGES = 4096
PLACES = (1 << 31) - 1


def winnowed(text: Column, k: int = 3, window: int = 8) -> Column:
    """The kept hashes as an array of longs, in order of place: 32 bits of hash
    above 31 bits that fall as the place grows. Null reads as empty; a text of
    fewer than ``k`` tokens has one hash, one without any has none."""
    text = F.coalesce(text, F.lit(""))
    tokens = F.regexp_extract_all(text, F.lit(TOKEN), F.lit(0))

    def grams(t: Column) -> Column:
        last = F.greatest(F.size(t) - F.lit(k), F.lit(0))
        gram = lambda i: F.xxhash64(*[F.get(t, i + j) for j in range(k)])
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.shiftleft(F.shiftright(gram(i), 32), 31) + (F.lit(PLACES) - i))

    def minima(h: Column) -> Column:
        last = F.greatest(F.size(h) - F.lit(window - 1), F.lit(1))
        return F.array_distinct(F.transform(F.sequence(F.lit(1), last), lambda i: F.array_min(F.slice(h, i, window))))

    # A lambda's argument is computed once for all its uses.
    once = lambda value, f: F.get(F.transform(F.array(value), f), 0)
    return F.when(F.btrim(text, F.lit(" \t\n\x0b\f\r")) == "", F.array().cast("array<long>")).otherwise(once(tokens, lambda t: once(grams(t), minima)))


def hashes(kept: Column) -> Column:
    return F.transform(kept, lambda x: F.shiftright(x, 31).cast("int"))


def places(kept: Column) -> Column:
    """Token places, from 0, of the kept hashes."""
    return F.transform(kept, lambda x: (F.lit(PLACES) - x.bitwiseAND(PLACES)).cast("int"))


def as_string(kept: Column) -> Column:
    """The hashes in order, eight hexadecimal digits each."""
    return F.concat_ws("", F.transform(kept, lambda x: F.lpad(F.hex(F.shiftright(x, 31).bitwiseAND(0xFFFFFFFF)), 8, "0")))


def likeness(a: Column, b: Column) -> Column:
    """Common hashes over all hashes of two fingerprints; 1 for two empty ones."""
    union = F.size(F.array_union(hashes(a), hashes(b)))
    return F.when(union == 0, 1.0).otherwise(F.size(F.array_intersect(hashes(a), hashes(b))) / union)


def with_next(rows: DataFrame, id_col: str, columns: list[str]) -> DataFrame:
    """``rows`` with ``next_<column>`` from the row with the next smaller integer
    id; after the smallest id comes the largest.

    Ids are cut into at most RANGES ranges. The row with the largest id of a
    range also goes to the next higher range, whose last row needs it. Rows
    without an id are followed by nothing; repeated ids follow each other.
    """
    low, high = rows.agg(F.min(id_col), F.max(id_col)).first()
    if low is None:
        return rows.select("*", *[F.lit(None).cast(rows.schema[c].dataType).alias(f"next_{c}") for c in columns])
    width = (int(high) - int(low)) // RANGES + 1
    part = F.floor((F.col(id_col) - F.lit(low)) / F.lit(width)).cast("int")
    tops = sorted((r[0], r[1]) for r in rows.where(F.col(id_col).isNotNull()).groupBy(part).agg(F.max(id_col)).collect())
    above = {top: tops[(i + 1) % len(tops)][0] for i, (_, top) in enumerate(tops)}  # at most RANGES entries
    goes = F.get(F.array(*[F.lit(above[top]) for _, top in tops]), F.array_position(F.array(*[F.lit(top) for _, top in tops]), F.col(id_col)).cast("int") - 1)
    copies = F.array_compact(F.array(
        F.struct(part.alias("part"), F.lit(False).alias("extra")),
        F.when(goes.isNotNull(), F.struct(goes.alias("part"), F.lit(True).alias("extra")))))
    spread = rows.withColumn("__to", F.explode(copies)).select("*", "__to.part", "__to.extra").drop("__to")
    order = Window.partitionBy("part").orderBy("extra", F.col(id_col).desc())
    found = spread.select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns])
    return found.where(~F.col("extra")).drop("part", "extra")


def edited_document_likeness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, in which the first
    half of the next document replaces the second half, and how alike they are."""
    docs = table(spark, sf_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = with_next(docs.withColumn("kept", winnowed(F.col("text"))), "doc_id", ["text", "kept"])
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half))
    rows = rows.select("doc_id", "kept", "next_kept", n.cast("long").alias("n_chars"), edited.alias("edited"))
    rows = rows.withColumn("edited_kept", winnowed(F.col("edited")))
    return rows.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), as_string(F.col("kept")).alias("fingerprint"),
        as_string(F.col("edited_kept")).alias("edited_fingerprint"), likeness(F.col("kept"), F.col("edited_kept")).alias("near_edited"),
        likeness(F.col("kept"), F.col("next_kept")).alias("near_next"), places(F.col("kept")).alias("places"))
