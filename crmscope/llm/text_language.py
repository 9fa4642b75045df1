"""Language of documents by Bayesian fusion of independent evidence.

For each known language the log probabilities of four kinds of evidence add up:

- the text: hashes of its words, which are runs of letters in lower case, under a naive Bayes
  model learnt from all declared texts;
- the declared markup language (``lang`` attribute or column), right with a given trust;
- the address suffix (``.de``), by how often each declared language comes with it;
- the host's prior: declared languages on the host, smoothed towards those of its parent
  domain, which are smoothed towards those of the whole corpus.

A further candidate, an unknown language that uses all words alike, collects texts that no known
language explains. All counts come from grouped aggregation, so a host with a third of all
documents is one row of counts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmscope.llm.words import Texts, find_words, text_slices, word_hashes

FEATURES = 1 << 15
HOST_WEIGHT = 20.0
DECLARED_TRUST = 0.9
UNKNOWN_PRIOR = 1e-3
MOST_EVIDENCE_WORDS = 200.0

_LOWER_OR_SPACE = np.arange(256, dtype=np.uint8)
_LOWER_OR_SPACE[:128] = [ord(chr(x).lower()) if chr(x).isalpha() else 32 for x in range(128)]


def url_host(url: Column) -> Column:
    """Lower-case host of a URL without ``www.`` and port; null without one."""
    host = F.lower(F.regexp_extract(url, r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?([^/?#:]+)", 1))
    return F.when(host != "", host)


def _plain(texts: Texts) -> Texts:
    """The texts in lower case, with a space for each ASCII character that is no letter."""
    data, before = _LOWER_OR_SPACE[texts.data], texts.data[:-1]
    # In UTF-8 the capitals from À to Þ are C3 80 to C3 9E, each 20 below its small letter; C3 97 is the sign ×.
    after = texts.data[1:]
    data[1:][(before == 0xC3) & (after <= 0x9E) & (after != 0x97)] += 0x20
    return Texts(texts.first_row, data, texts.offsets)


def _features(column: pa.Array) -> Iterator[tuple]:
    for texts in map(_plain, text_slices(column)):
        words = find_words(texts)
        yield texts, words, (word_hashes(texts, words) >> np.uint64(64 - 15)).astype(np.int64)


def _word_counts(languages: Sequence[str]):
    """Counts of hashed words per declared language, summed over a task's rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(languages), FEATURES), np.int64)
        for batch in batches:
            declared = batch.column(0).to_numpy(zero_copy_only=False)
            for texts, words, features in _features(batch.column(1)):
                names = declared[texts.first_row:texts.first_row + len(texts)]
                for k, language in enumerate(languages):
                    total[k] += np.bincount(features[(names == language)[words.owners()]], minlength=FEATURES)
        language, feature = np.nonzero(total)
        yield pa.RecordBatch.from_pydict({"language": language.astype(np.int32), "feature": feature.astype(np.int32),
                                          "n": total[language, feature]})
    return run


def _text_evidence(weights):
    """Number of words and log probability of the text under each language, the unknown one last."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = weights.value
        for batch in batches:
            for texts, words, features in _features(batch.column(4)):
                sums = np.stack([np.concatenate(([0.0], np.cumsum(row[features]))) for row in table])
                found = sums[:, words.bounds[1:]] - sums[:, words.bounds[:-1]]
                # Words of one text are not independent: long texts count as a fixed number of words.
                found *= MOST_EVIDENCE_WORDS / np.maximum(MOST_EVIDENCE_WORDS, words.counts())
                offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(table)
                rows = slice(texts.first_row, texts.first_row + len(texts))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(i)[rows] for i in range(4)), pa.array(words.counts(), pa.int64()),
                     pa.ListArray.from_arrays(offsets, found.T.ravel())],
                    ["id", "key", "declared", "host", "n_words", "evidence"])
    return run


def _shares(counts: Sequence[Column], parent: Sequence[Column], weight: float) -> Column:
    """Shares of the counts, smoothed by ``weight`` rows with the parent's shares."""
    total = sum(counts[1:], counts[0])
    return F.array(*[(n + weight * p) / (total + weight) for n, p in zip(counts, parent)])


def identify_languages(docs: DataFrame, languages: Sequence[str] = ("en", "de", "fr", "es"), id_col: str = "doc_id",
                       text_col: str = "text", declared_col: str = "lang", host: Column | None = None,
                       least_probability: float = 0.5) -> DataFrame:
    """The most probable language of every row.

    ``host`` is an expression for the document's host or source; its last label is the address
    suffix, and all but its first label the parent domain. Returns the id column, ``key`` (a hash of the row's id
    and text), ``n_words`` (runs of letters), ``declared``, ``language``, ``probability`` and ``kept``: whether a
    known language reaches ``least_probability``. ``language`` is null where the unknown language wins.

    A null text, or one without letters, has no words and is not kept, whatever it declares. A null or unlisted
    declared language and a null host give no evidence. Repeated rows count and are judged one by one.
    """
    spark, k = docs.sparkSession, len(languages)
    declared = F.lower(F.substring(F.trim(F.col(declared_col)), 1, 2))
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(F.col(id_col), F.col(text_col)).alias("key"),
                       F.when(declared.isin(list(languages)), declared).alias("declared"),
                       (F.lit(None).cast("string") if host is None else host).alias("host"), F.col(text_col).alias("text"))

    counts = np.zeros((k, FEATURES))
    words = rows.where("declared is not null").select("declared", "text").mapInArrow(
        _word_counts(languages), "language int, feature int, n long")
    for r in words.groupBy("language", "feature").agg(F.sum("n").alias("n")).toLocalIterator():
        counts[r.language, r.feature] = r.n
    smooth = counts + 0.1 + 10 * counts.sum(axis=0) / max(1.0, counts.sum())
    weights = spark.sparkContext.broadcast(np.log(np.vstack((smooth / smooth.sum(axis=1, keepdims=True), np.full(FEATURES, 1 / FEATURES)))))

    def per_language(by: str) -> DataFrame:
        return hosts.groupBy(by).agg(*[F.sum(f"n{i}").alias(f"{by}{i}") for i in range(k)])

    hosts = rows.groupBy("host").agg(*[F.sum((F.col("declared") == x).cast("double")).alias(f"n{i}") for i, x in enumerate(languages)]) \
        .na.fill(0.0).withColumn("suffix", F.regexp_extract("host", r"\.([^.]+)$", 1)) \
        .withColumn("parent", F.regexp_extract("host", r"^[^.]+\.(.+\..+)$", 1))
    sums = hosts.agg(*[F.sum(f"n{i}") for i in range(k)]).first()
    overall = [((sums[i] or 0) + 1) / (sum(x or 0 for x in sums) + k) for i in range(k)]
    parent = hosts.join(per_language("parent"), "parent").join(per_language("suffix"), "suffix") \
        .withColumn("p", F.when(F.col("parent") == "", F.array(*map(F.lit, overall))).otherwise(
            _shares([F.col(f"parent{i}") for i in range(k)], [F.lit(x) for x in overall], HOST_WEIGHT)))
    prior = _shares([F.col(f"n{i}") for i in range(k)], [F.col("p")[i] for i in range(k)], HOST_WEIGHT)
    # P(suffix | language) up to a factor that is the same for all languages.
    suffix = F.when(F.col("suffix") == "", F.array(*[F.lit(1.0)] * k)).otherwise(F.transform(
        _shares([F.col(f"suffix{i}") for i in range(k)], [F.lit(x) for x in overall], HOST_WEIGHT),
        lambda p, i: p / F.element_at(F.array(*map(F.lit, overall)), i + 1)))
    hosts = parent.select(F.col("host").alias("h"), F.transform(F.arrays_zip(prior.alias("a"), suffix.alias("b")),
                                                                lambda x: F.log(x["a"]) + F.log(x["b"])).alias("place"))

    id_type = rows.schema["id"].dataType.simpleString()
    read = rows.mapInArrow(_text_evidence(weights), f"id {id_type}, key long, declared string, host string, n_words long, evidence array<double>")
    says = F.array(*[F.when(F.col("declared").isNull(), 0.0).when(F.col("declared") == x, float(np.log(DECLARED_TRUST)))
                     .otherwise(float(np.log((1 - DECLARED_TRUST) / max(1, k - 1)))) for x in languages])
    no_place = F.array(*[F.lit(float(np.log(x))) for x in overall])
    score = F.concat(F.transform(F.arrays_zip(F.slice("evidence", 1, k).alias("t"), says.alias("d"), F.coalesce("place", no_place).alias("h")),
                                 lambda x: x["t"] + x["d"] + x["h"]),
                     F.array(F.col("evidence")[k] + float(np.log(UNKNOWN_PRIOR))))
    best = F.array_max("score")
    number = F.array_position("score", best)
    return read.join(hosts, F.col("host").eqNullSafe(F.col("h")), "left").withColumn("score", score).select(
        F.col("id").alias(id_col), "key", "n_words", "declared",
        F.when((F.col("n_words") > 0) & (number <= k), F.element_at(F.array(*map(F.lit, languages)), F.least(number, F.lit(k)).cast("int"))).alias("language"),
        (1 / F.aggregate("score", F.lit(0.0), lambda a, x: a + F.exp(x - best))).alias("probability")) \
        .withColumn("kept", F.col("language").isNotNull() & (F.col("probability") >= least_probability))
