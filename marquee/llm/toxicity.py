"""Toxicity by compression distance.

Two zstandard dictionaries are trained on passages of labelled texts: one on those
that mark toxic documents, one on those that ordinary documents have as well. Windows
of a text are compressed with each of them and with none; one that gets shorter
with the toxic dictionary than otherwise by a calibrated share of its length is a
hit. The number of distinct hits gives the probability.

Abuse may be scattered in single words or be a phrase of ordinary ones, so every
word is a window, and so is every run of ``WINDOW`` words that begins with two
words that follow each other in the toxic dictionary: only there can the dictionary
save more than it saves on the words alone. A window is repeated, because zstandard
saves nothing on a few bytes. Words that ordinary texts use and that only happen to be
part of a marking word are no hits, although the toxic dictionary shortens them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from marquee.llm.language import held_out
from marquee.llm.texts import as_bytes, words_of
from marquee.session import scratch_path
from marquee.sources.tables import read_table

TRAINING_DOCUMENTS = 50_000  # labelled documents learned from, at most about so many
PASSAGES = (1, 2, 4)  # words of the passages that dictionaries are trained on
WINDOW = 4
LEAST_DOCUMENTS = 3  # toxic ones that a passage has to be in
#: How unlikely it has to be that a passage is in so many toxic documents by chance, as a natural logarithm; one pair
#: of dictionaries is trained for each.
EVIDENCE = (6, 12, 24)
GAINS = (20, 30, 40, 50, 55, 60, 65, 70, 80)  # percent of a window saved that may make a hit
REPEATS = 3
WAYS = 2  # of counting hits; the second one is for texts in which the first finds nothing
THRESHOLD = 0.3


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters(
        window_log=max(12, len(dictionary).bit_length() + 1), hash_log=12, chain_log=12, search_log=4, min_match=4,
        strategy=zstandard.STRATEGY_LAZY, write_content_size=False, write_checksum=False, write_dict_id=False)
    content = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(dict_data=content, compression_params=parameters)


class Dictionaries:
    """What a toxic and an ordinary dictionary are made of: passages, the one that costs least to refer to last.

    ``harmless`` words are never hits.
    """

    def __init__(self, toxic: list[bytes], ordinary: list[bytes], harmless: set[bytes]):
        self.harmless = harmless
        self.toxic, self.ordinary = (b" " + b" ".join(x) + b" " for x in (toxic, ordinary))
        self.follow: dict[bytes, set[bytes]] = {}
        for words in map(bytes.split, toxic):
            for word, after in zip(words, words[1:], strict=False):
                self.follow.setdefault(word, set()).add(after)


class Scanner:
    """Counts the distinct windows of texts that the toxic dictionary shortens more than the ordinary one."""

    def __init__(self, trained: Dictionaries):
        self.follow, self.harmless = trained.follow, trained.harmless
        self.toxic = _compressor(trained.toxic.rjust(8))
        self.others = [_compressor(trained.ordinary.rjust(8)), _compressor(b" " * 8)]
        self.plain: set[bytes] = set()
        self.gains: dict[bytes, int] = {}

    def _learn(self, windows: set[bytes]) -> None:
        for window in windows - self.gains.keys() - self.plain:
            repeated = b" " + (window + b" ") * REPEATS
            otherwise = min(len(x.compress(repeated)) for x in self.others)
            gain = 100 * (otherwise - len(self.toxic.compress(repeated))) // (len(window) + 1)
            if gain >= GAINS[0]:
                self.gains[window] = gain
            else:
                self.plain.add(window)

    def hits(self, text: bytes) -> list[int]:
        """The number of distinct windows that gain at least each of ``GAINS``; of runs that overlap, the first counts."""
        words = words_of(text)
        distinct = set(words)
        single = distinct - self.harmless
        runs = []
        if not distinct.isdisjoint(self.follow):
            after = self.follow.get
            runs = [(i, b" ".join(words[i:i + WINDOW])) for i, (word, following) in enumerate(zip(words, words[1:], strict=False))
                    if following in after(word, ())]
        self._learn(single.union(run for _, run in runs))
        gains = [self.gains[w] for w in single if w in self.gains]
        runs = [(i, run, self.gains[run]) for i, run in runs if run in self.gains]
        found = []
        for least in GAINS:
            abusive, free = set(), 0
            for i, run, gain in runs:
                if i >= free and gain >= least:
                    abusive.add(run)
                    free = i + WINDOW
            found.append(sum(g >= least for g in gains) + len(abusive))
        if len(self.plain) > 500_000:  # what a task remembers is bounded
            self.plain.clear()
        if len(self.gains) > 100_000:
            self.gains.clear()
        return found


def count_hits(dictionaries: list[Dictionaries], text: str | Column) -> Column:
    """The hits of a text column with each pair of dictionaries, for each of ``GAINS``, in one array."""

    def hits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanners = [Scanner(x) for x in dictionaries]
        for texts in batches:
            texts = [x.as_buffer().to_pybytes() for x in as_bytes(texts)]
            yield pa.array([[n for s in scanners for n in s.hits(x)] for x in texts], pa.list_(pa.int32()))

    hits.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(hits, ArrayType(IntegerType()))(text)


def _count_passages(docs: DataFrame, lengths: tuple[int, ...], choose: Callable[[set[bytes]], set[bytes]] = set) -> DataFrame:
    """In how many of ``docs`` each passage stands (``passage``, ``n``), of those that ``choose`` picks from a text's own."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter[bytes] = Counter()
            for text in as_bytes(batch.column(0)):
                words = words_of(text.as_buffer().to_pybytes())
                counts.update(choose({b" ".join(words[i:i + n]) for n in lengths for i in range(len(words) - n + 1)}))
            yield pa.record_batch([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["passage", "n"])

    return docs.select("text").mapInArrow(count, "passage binary, n bigint").groupBy("passage").agg(F.sum("n").alias("n"))


def train_dictionaries(labelled: DataFrame) -> list[Dictionaries]:
    """Pairs of dictionaries for toxic and ordinary text, one for each of ``EVIDENCE``, from rows (``text``, ``toxic``).

    Passages that are in several toxic documents are counted in the ordinary ones
    too. Those that toxic documents have more often than chance explains make the
    toxic dictionary, whose size follows from their number; the other one gets the
    commonest of the rest, up to the same size. Parts of marking words that ordinary
    documents use as words are harmless.
    """
    sizes = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    share = sizes.get(1, 0) / max(sum(sizes.values()), 1)
    # The labelled documents are bounded in number, and so are the passages that several of them share.
    shared = _count_passages(labelled.where("toxic = 1"), PASSAGES).where(F.col("n") >= LEAST_DOCUMENTS)
    toxic = {bytes(r["passage"]): r["n"] for r in shared.collect()}
    ordinary = {bytes(r["passage"]): r["n"] for r in _count_passages(labelled.where("toxic = 0"), PASSAGES, set(toxic).intersection).collect()}
    marks, rest = {}, []
    for passage, n in toxic.items():
        expected = share * (n + ordinary.get(passage, 0))
        if n > expected:
            marks[passage] = n * np.log(n / expected) - n + expected  # Chernoff's bound for a Poisson count
        else:
            rest.append(passage)
    rest.sort(key=lambda x: (-ordinary[x], x))
    content = b" ".join({word for x, evidence in marks.items() if evidence >= EVIDENCE[0] for word in x.split()})
    # One condition on both columns is checked after counting, so once per distinct word.
    inside = F.when(F.col("n") >= LEAST_DOCUMENTS, F.contains(F.lit(content), "passage"))
    parts = {bytes(r["passage"]) for r in _count_passages(labelled.where("toxic = 0"), (1,)).where(inside).collect()} - marks.keys()
    trained = []
    for least in EVIDENCE:
        marking = _without_parts([x for x, evidence in marks.items() if evidence >= least])
        marking.sort(key=lambda x: (toxic[x], x))
        fitting = np.cumsum([len(x) + 1 for x in rest]) <= sum(len(x) + 1 for x in marking)
        trained.append(Dictionaries(marking, [x for x, fits in zip(rest, fitting, strict=True) if fits][::-1], parts))
    return trained


def _without_parts(passages: list[bytes]) -> list[bytes]:
    """The passages that are not part of a longer one in the list."""
    parts = {b" ".join(words[i:i + n]) for words in map(bytes.split, passages)
             for n in range(1, len(words)) for i in range(len(words) - n + 1)}
    return [x for x in passages if x not in parts]


def calibrate(hits: DataFrame) -> tuple[int, float, list[tuple[int, float]]]:
    """How to read hits, from rows (``hits``, ``toxic``): the way of counting them that tells most, the probability
    without any, and each number of hits from which it is higher, with the probability from there on.
    """
    rows = hits.select("toxic", F.posexplode("hits").alias("way", "n")).groupBy("way", "n", "toxic").count().collect()
    if not rows:
        return 0, 0.5, []
    counts = np.zeros((len(EVIDENCE) * len(GAINS), max(r["n"] for r in rows) + 1, 2))
    for r in rows:
        counts[r["way"], r["n"], r["toxic"]] = r["count"]
    prior = (counts[0, :, 1].sum() + 1) / (counts[0].sum() + 2)
    chances = (counts[:, :, 1] + 2 * prior) / (counts.sum(axis=2) + 2)
    loss = -(counts[:, :, 1] * np.log(chances) + counts[:, :, 0] * np.log(1 - chances)).sum(axis=1)
    best = int(loss.argmin())
    # Numbers of hits that no labelled text has say nothing of their own.
    seen = np.flatnonzero(counts[best].sum(axis=1))
    rising = np.maximum.accumulate(np.where(seen > 0, chances[best, seen], chances[best, 0]))
    steps = [(int(n), float(p)) for n, p, before in zip(seen, rising, [chances[best, 0], *rising], strict=False) if p > before]
    return best, float(chances[best, 0]), steps


def toxicity(docs: DataFrame, labelled: DataFrame) -> Column:
    """A column with the probability that ``text`` of ``docs`` is toxic, learned from rows (``text``, ``toxic``).

    Null texts count as empty and get the probability of a text without hits.
    Equal texts get equal probabilities, however often they repeat, and a text is read whole,
    however long it is. Without labelled rows every text gets one half.
    """
    path = scratch_path(docs.sparkSession, "labelled")
    labelled.select("text", F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)").write.parquet(path)
    labelled = docs.sparkSession.read.parquet(path)
    # Thresholds are set on texts that the dictionaries were not trained on.
    first_half = F.pmod(F.xxhash64("text"), F.lit(2)) == 0
    dictionaries = train_dictionaries(labelled.where(first_half))
    path = scratch_path(docs.sparkSession, "hits")
    labelled.where(~first_half).select("toxic", count_hits(dictionaries, "text").alias("hits")).write.parquet(path)
    undecided = docs.sparkSession.read.parquet(path)
    way, chance, steps = calibrate(undecided)
    ways = []
    while steps and len(ways) < WAYS:
        ways.append((way, steps))
        undecided = undecided.where(F.col("hits")[way] < steps[0][0])
        way, lowest, steps = calibrate(undecided)
        chance = lowest if steps and len(ways) < WAYS else chance
    if not ways:
        return F.lit(chance)
    used = sorted({way // len(GAINS) for way, _ in ways})
    hits, score = count_hits([dictionaries[x] for x in used], "text"), F
    for way, steps in ways:
        n = hits[used.index(way // len(GAINS)) * len(GAINS) + way % len(GAINS)]
        for least, higher in reversed(steps):
            score = score.when(n >= least, higher)
    return score.otherwise(chance)


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every stored document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    labels = read_table(spark, root, "labels").where(~held_out() & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    share = min(1.0, TRAINING_DOCUMENTS / max(labels.count(), 1))
    labels = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    score = toxicity(docs, docs.join(F.broadcast(labels), "doc_id"))
    return docs.select("doc_id", held_out().alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int"))
