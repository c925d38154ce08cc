"""Language identification by Bayesian fusion of text, declared language, address and host.

For each language a naive Bayes model holds how often each hashed byte trigram occurs; it is counted
over all texts that declare the language. A text's likelihood is multiplied by the odds of its
declared markup language, of the country suffix or language folder in its address, and of its host.
Host priors are smoothed towards the host's domain, and those towards the whole corpus, by grouped
sums. A further class, `und`, in which every trigram is equally likely, stands for text that fits no
language.

Texts without any letter (null and empty ones too) are `und` and not accepted. Missing columns or
null evidence change nothing. Repeated rows are judged alike. Other columns are left out.
"""

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T

from .frames import map_batches, settled, with_key_check

LANGUAGES = ("de", "en", "es", "fr")
BUCKETS = 1 << 15
# A text's evidence counts as that of this many trigrams at most: neighbouring trigrams are not independent.
WEIGHT = 60
# How often a declaration, an address or a host's history is taken to be right.
TRUST_DECLARED, TRUST_ADDRESS = 0.9, 0.8
# Weight, in documents, of the wider prior when a host or domain has few documents of its own.
SMOOTHING = 10.0

# Country suffixes that speak for one of the languages.
SUFFIXES = {"de": "de", "at": "de", "es": "es", "mx": "es", "ar": "es", "fr": "fr", "uk": "en", "us": "en", "au": "en", "ie": "en"}


def markup_language(html: str) -> Column:
    """The two-letter language that a page's html element declares, or null."""
    return F.nullif(F.lower(F.regexp_extract(html, r"""(?i)<html\b[^>]*?\s(?:xml:)?lang\s*=\s*["']?\s*([a-z]{2})(?![a-z])""", 1)), F.lit(""))


def trigram_buckets(text: str) -> np.ndarray:
    """A bucket for each three neighbouring bytes of the lower-cased text; digits and symbols are gaps."""
    data = np.frombuffer(" ".join(re.split(r"[\W\d_]+", text.lower())).encode("utf-8", "replace"), dtype=np.uint8).astype(np.uint32)
    if len(data) < 3:
        return np.zeros(0, dtype=np.uint32)
    mixed = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761)
    return mixed >> np.uint32(32 - BUCKETS.bit_length() + 1)


def trigram_model(docs: DataFrame, languages=LANGUAGES, declared: str = "lang") -> np.ndarray:
    """Log probabilities [language, bucket], counted over all texts with a declared language.

    Only one sum for each language and bucket reaches the driver, whatever the corpus's size.
    """
    def count(batches):
        counts = {x: np.zeros(BUCKETS, dtype=np.int64) for x in languages}
        for batch in batches:
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                counts[lang] += np.bincount(trigram_buckets(text), minlength=BUCKETS)
        for lang, n in counts.items():
            held = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(held), pa.string()), pa.array(held, pa.int32()), pa.array(n[held], pa.int64())], names=["lang", "bucket", "n"])

    told = docs.select("text", F.lower(F.substring(declared, 1, 2)).alias("lang")).filter(F.col("lang").isin(*languages) & F.col("text").isNotNull())
    sums = told.mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.full((len(languages), BUCKETS), 0.5)
    np.add.at(counts, ([languages.index(x) for x in sums["lang"].to_pylist()], sums["bucket"].to_numpy()), sums["n"].to_numpy())
    return np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)


def text_evidence(docs: DataFrame, model: np.ndarray) -> DataFrame:
    """Adds `evidence`: a log likelihood for each language and, last, for `und`; null without letters."""
    shared = docs.sparkSession.sparkContext.broadcast(np.vstack([model, np.full((1, BUCKETS), -np.log(BUCKETS), dtype=np.float32)]))

    def build():
        logs = shared.value

        def score(text):
            found = trigram_buckets(text or "")
            if not len(found):
                return None
            return (logs[:, found].mean(axis=1, dtype=np.float64) * min(len(found), WEIGHT)).tolist()

        return lambda batch: [pa.array([score(x) for x in batch.column("text").to_pylist()], pa.list_(pa.float64()))]

    return map_batches(docs, [T.StructField("evidence", T.ArrayType(T.DoubleType()))], build, replace=["text"])


def _odds(said: Column, lang: str, trust: float, n: int) -> Column:
    """Log likelihood of what was said if `lang` is right; 0 if nothing was said."""
    return F.when(said == lang, F.lit(float(np.log(trust)))).when(said.isNotNull(), F.lit(float(np.log((1 - trust) / n)))).otherwise(F.lit(0.0))


def _shares(log_weights: Column) -> Column:
    top = F.array_max(log_weights)
    raised = F.transform(log_weights, lambda x: F.exp(x - top))
    total = F.aggregate(raised, F.lit(0.0), lambda a, b: a + b)
    return F.transform(raised, lambda x: x / total)


def identify_language(docs: DataFrame, declared: str = "lang", host: str = "source", address: str | None = None, languages=LANGUAGES, min_confidence: float = 0.5) -> DataFrame:
    """(doc_id, version, lang, confidence, text_lang, accepted) for each row of `docs`.

    `version` is the hash of the text, to tell rows with one id apart. `address` names a column of
    URLs, if there is one; `lang` is null-safe evidence, not the answer.
    """
    classes, n = [*languages, "und"], len(languages)
    url = F.lower(F.col(address)) if address else F.lit(None).cast("string")
    suffix = F.create_map(*[F.lit(x) for pair in SUFFIXES.items() for x in pair])[F.nullif(F.regexp_extract(url, r"^[a-z]+://[^/:?#]*\.([a-z]{2})(?:[/:?#]|$)", 1), F.lit(""))]
    folder = F.regexp_extract(url, r"^[a-z]+://[^/]+/([a-z]{2})(?:[/?#]|$)", 1)
    said = F.lower(F.substring(declared, 1, 2))
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("version"), F.when(said.isin(*languages), said).alias("said"),
                       F.coalesce(F.when(folder.isin(*languages), folder), suffix).alias("placed"), F.lower(F.coalesce(F.col(host), F.lit(""))).alias("host"))
    rows = settled(text_evidence(rows, trigram_model(docs, languages, declared)).withColumn("domain", F.regexp_extract("host", r"([^.]+\.)?[^.]*$", 0)))

    # What each host's texts say by themselves, summed by host and domain.
    told = rows.filter("evidence IS NOT NULL").withColumn("p", _shares(F.col("evidence")))
    sums = [F.sum(F.col("p")[i]).alias(c) for i, c in enumerate(classes)]
    hosts = settled(told.groupBy("domain", "host").agg(*sums))
    domains = hosts.groupBy("domain").agg(*[F.sum(c).alias(f"d_{c}") for c in classes])
    whole = hosts.agg(*[F.sum(c) for c in classes]).first()
    total = sum(x or 0 for x in whole) + SMOOTHING
    wide = [((x or 0) + SMOOTHING / len(classes)) / total for x in whole]
    plus = lambda cols: sum((F.col(c) for c in cols[1:]), F.col(cols[0]))
    middle = [(F.col(f"d_{c}") + SMOOTHING * w) / (plus([f"d_{x}" for x in classes]) + SMOOTHING) for c, w in zip(classes, wide)]
    prior = F.array(*[F.log((F.col(c) + SMOOTHING * m) / (plus(classes) + SMOOTHING)) for c, m in zip(classes, middle)])
    priors = hosts.join(domains, "domain").select("host", prior.alias("prior"))

    other = F.array(*[_odds(F.col("said"), c, TRUST_DECLARED, n) + _odds(F.col("placed"), c, TRUST_ADDRESS, n) for c in classes])
    fused = F.zip_with(F.zip_with("evidence", "prior", lambda a, b: a + b), other, lambda a, b: a + b)
    best = lambda shares: F.element_at(F.array(*[F.lit(c) for c in classes]), F.array_position(shares, F.array_max(shares)).cast("int"))
    joined = with_key_check(rows, "host").join(with_key_check(priors, "host"), ["host", "key_check"], "left").withColumn("shares", _shares(fused))
    judged = joined.select("doc_id", "version", F.coalesce(best(F.col("shares")), F.lit("und")).alias("lang"), F.coalesce(F.array_max("shares"), F.lit(1.0)).alias("confidence"), best(F.col("evidence")).alias("text_lang"))
    return judged.withColumn("accepted", (F.col("lang") != "und") & (F.col("confidence") >= min_confidence))
