"""Finding benchmark passages in training text with a positional inverted index.

The index is a table of segments, each covering some documents: its terms, and
for each term the places where it stands. To find a phrase in a segment, the
places of its rarest term, moved back by the term's offset in the phrase, are
intersected with those of its other terms, rarest first. Most phrases end at a
term that a segment doesn't have. Segments are searched where they lie; only
the phrases travel, in blocks of bounded size.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castbook.llm.common import column_type, table, utf8
from castbook.sources.shared import new_output_dir

#: Letters, digits and all characters beyond ASCII belong to words; A-Z becomes a-z.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
WINDOW = 10
SEGMENT_WORDS = 1_000_000
BLOCK_WORDS = 500_000


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


def write_index(docs: DataFrame, id_col: str, text_col: str, path: str, gap: int = WINDOW) -> None:
    """Writes the positional index of ``docs`` as a Parquet table of segments.

    A segment closes once it has SEGMENT_WORDS words. Places count on through
    its documents with ``gap`` free places after each, so that no phrase of up
    to ``gap`` + 1 words crosses documents. Null text has no words.
    """
    kind = column_type(docs, id_col)

    def index(batches):
        def segment():
            codes = np.fromiter(found, np.int32, len(found))
            order = np.argsort(codes, kind="stable")
            sizes = np.array(lengths, np.int64)
            starts = np.concatenate([[0], np.cumsum(sizes + gap)[:-1]])
            places = np.arange(len(codes)) + np.repeat(np.arange(len(sizes)) * gap, sizes)
            return pa.RecordBatch.from_arrays(
                [pa.array([ids], pa.list_(id_type)), pa.array([starts.tolist()], pa.list_(pa.int64())), pa.array([lengths], pa.list_(pa.int64())),
                 pa.array([b" ".join(terms)], pa.binary()), pa.array([np.bincount(codes, minlength=len(terms)).astype(np.int32).tobytes()], pa.binary()),
                 pa.array([places[order].astype(np.int32).tobytes()], pa.binary())],
                names=["ids", "starts", "lengths", "terms", "counts", "places"])

        def fresh():
            terms = defaultdict()
            terms.default_factory = terms.__len__
            return terms, [], [], []

        terms, found, ids, lengths = fresh()
        for batch in batches:
            id_type = batch.schema.field(0).type
            data, bounds = utf8(batch.column(1))
            raw = data.tobytes()
            for i, doc in enumerate(batch.column(0).to_pylist()):
                words = words_of(raw[bounds[i] : bounds[i + 1]])
                found.extend(map(terms.__getitem__, words))
                ids.append(doc)
                lengths.append(len(words))
                if len(found) >= SEGMENT_WORDS:
                    yield segment()
                    terms, found, ids, lengths = fresh()
        if ids:
            yield segment()

    docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        index, f"ids array<{kind}>, starts array<long>, lengths array<long>, terms binary, counts binary, places binary").write.parquet(path)


class Segment:
    """The postings of one segment, by term."""

    def __init__(self, terms: bytes, counts: bytes, places: bytes):
        self.number = {t: i for i, t in enumerate(terms.split(b" "))} if terms else {}
        self.ends = np.concatenate([[0], np.cumsum(np.frombuffer(counts, np.int32))])
        self.places = np.frombuffer(places, np.int32)

    def postings(self, phrase: tuple[bytes, ...]) -> list[tuple[int, np.ndarray]] | None:
        """(offset in the phrase, places) of each term, rarest first; None if one is missing."""
        numbers = []
        for term in phrase:
            number = self.number.get(term)
            if number is None:
                return None
            numbers.append(number)
        found = [(i, self.places[self.ends[n] : self.ends[n + 1]]) for i, n in enumerate(numbers)]
        return sorted(found, key=lambda x: len(x[1]))

    def exact(self, phrase: tuple[bytes, ...]) -> np.ndarray:
        """Places where the phrase begins."""
        lists = self.postings(phrase)
        if lists is None:
            return self.places[:0]
        at = lists[0][1] - lists[0][0]
        for offset, places in lists[1:]:
            if not len(at):
                break
            k = np.minimum(np.searchsorted(places, at + offset), len(places) - 1)
            at = at[places[k] == at + offset]
        return at

    def near(self, phrase: tuple[bytes, ...], distance: int) -> np.ndarray:
        """Places of the phrase's rarest term that have all its other terms
        within ``distance`` words, in any order."""
        lists = self.postings(tuple(dict.fromkeys(phrase)))
        if lists is None:
            return self.places[:0]
        at = lists[0][1]
        for _, places in lists[1:]:
            k = np.searchsorted(places, at)
            after = places[np.minimum(k, len(places) - 1)]
            before = places[np.maximum(k - 1, 0)]
            at = at[np.minimum(np.abs(after - at), np.abs(at - before)) <= distance]
        return at


def phrase_blocks(spark: SparkSession, items: DataFrame, window: int) -> list:
    """Broadcast blocks of {phrase: item ids}, each of about BLOCK_WORDS item words.

    An item's phrases are its runs of ``window`` words, or the whole item if it
    has fewer; null and wordless items have none.
    """
    blocks, phrases, size = [], defaultdict(list), 0
    for item, text in items.dropna().toLocalIterator():
        words = words_of(text.encode())
        for i in range(max(1, len(words) - window + 1) if words else 0):
            phrases[tuple(words[i : i + window])].append(item)
        size += len(words)
        if size >= BLOCK_WORDS:
            blocks.append(spark.sparkContext.broadcast(dict(phrases)))
            phrases, size = defaultdict(list), 0
    return [*blocks, spark.sparkContext.broadcast(dict(phrases))]


def find_benchmark_passages(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW,
                            distance: int | None = None) -> DataFrame:
    """For each row of ``docs``: id, n_words, n_hit (words inside an occurrence
    of a phrase) and items (ids of the items with occurring phrases, each once).

    With ``distance``, a phrase also occurs where its words stand within that
    many words of its rarest one, in any order; then that word is hit. Null
    text has no words; repeated rows each get their row; items without id are
    left out.
    """
    spark = docs.sparkSession
    path = new_output_dir(spark, "positional-index")
    write_index(docs, id_col, text_col, path, max(window, distance or 0))
    blocks = phrase_blocks(spark, items.select(item_col, item_text_col), window)

    def search(batches):
        for batch in batches:
            id_type, item_type = batch.schema.field(0).type.value_type, kinds[1]
            for row in batch.to_pylist():
                starts, lengths = np.array(row["starts"]), np.array(row["lengths"])
                segment = Segment(row["terms"], row["counts"], row["places"])
                change = np.zeros(int(starts[-1] + lengths[-1]) + 2, np.int32)
                items = defaultdict(set)
                for block in blocks:
                    for phrase, of in block.value.items():
                        found = [(segment.exact(phrase), len(phrase))]
                        if distance is not None:
                            found.append((segment.near(phrase, distance), 1))
                        for at, length in found:
                            if len(at):
                                np.add.at(change, at, 1)
                                np.add.at(change, at + length, -1)
                                for doc in np.unique(np.searchsorted(starts, at, "right") - 1).tolist():
                                    items[doc].update(of)
                hit = np.concatenate([[0], np.cumsum(np.cumsum(change) > 0)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["ids"], id_type), pa.array(lengths), pa.array(hit[starts + lengths] - hit[starts]),
                     pa.array([sorted(items.get(i, ())) for i in range(len(starts))], pa.list_(item_type))],
                    names=["id", "n_words", "n_hit", "items"])

    from pyspark.sql.pandas.types import to_arrow_type

    kinds = (None, to_arrow_type(items.schema[item_col].dataType))
    return spark.read.parquet(path).mapInArrow(
        search, f"id {column_type(docs, id_col)}, n_words long, n_hit long, items array<{column_type(items, item_col)}>").withColumnRenamed("id", id_col)


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """doc_id, n_words, n_hit, n_items, items_sha256 (of the item ids, sorted as
    strings and joined by commas) and contaminated, for every document."""
    found = find_benchmark_passages(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))
    names = F.array_sort(F.col("items").cast("array<string>"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", names), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
