"""One query for each operator, over its whole table under `root`."""

import os
import string

from pyspark.sql import DataFrame, SparkSession, functions as F

from . import bpe, contamination, dialogues, jaccard, language, licences, lines, manifest, nearest, packing, pages, suffixes
from .frames import settled
from .lists import HOST


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages of three lines that stand in an earlier place."""
    return lines.remove_repeated_lines(table(spark, root, "documents").select("doc_id", "text"))


def licence_scan(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return licences.scan_licences(table(spark, root, "documents"))


def page_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every page by its main text, declared language, address and host."""
    declared = table(spark, root, "pages").select("page_id", "url", "html", language.markup_language("html").alias("lang"))
    texts = settled(pages.extract_main_text(declared)).withColumn("source", F.regexp_extract("url", HOST, 1))
    return language.identify_language(texts.withColumnRenamed("page_id", "doc_id"), address="url").withColumnRenamed("doc_id", "page_id")


def token_digests(spark: SparkSession, root: str, tokenizer_file: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = bpe.encode_and_decode(table(spark, root, "documents").select("doc_id", "text"), tokenizer_file)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 largest inner products for every twentieth vector, on components scaled to whole numbers."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = (table(spark, root, "embeddings").filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).filter(finite)
               .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("double")).alias("vector")))
    return nearest.top_k(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold most of a benchmark item's words, in whatever order."""
    return contamination.find_contamination(table(spark, root, "documents"), table(spark, root, "benchmark")).drop("version")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return pages.extract_main_text(table(spark, root, "pages").select("page_id", "url", "html"))


def similar_texts(spark: SparkSession, root: str) -> DataFrame:
    """The component of near copies that every document belongs to."""
    return jaccard.similar_documents(table(spark, root, "documents"))


def byte_deduplication(spark: SparkSession, root: str) -> DataFrame:
    """What remains of every document without the strings of 50 bytes that earlier documents have."""
    cut = suffixes.remove_repeated_bytes(table(spark, root, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_manifest(spark: SparkSession, root: str, height: int = manifest.HEIGHT) -> DataFrame:
    """Each document's place in the manifest of the table, and whether a possibly altered copy still verifies.

    In the copies, the texts of a third of the documents (by a checksum of their id) are in lower case.
    """
    docs = table(spark, root, "documents").select("doc_id", "source", "lang", "n_chars", "text")
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    digest = lambda text: manifest.row_digest(*[F.col(c) for c in ("doc_id", "source", "lang", "n_chars")], text)
    leaves = docs.select("doc_id", F.col("lang").alias("tree"), digest(F.col("text")).alias("leaf"), F.when(altered, digest(lower)).alias("altered_leaf"))
    proven = manifest.prove_rows(leaves, height).withColumn("folded_root", manifest.folded(F.coalesce("altered_leaf", "leaf"), F.col("path")))
    proof = F.array_join(F.transform("path", lambda step: F.concat(step["left"], step["right"])), "")
    return proven.select("doc_id", "leaf", "subroot", "root", F.sha2(proof, 256).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def packed_sequences(spark: SparkSession, root: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where each piece of every document lies in the training sequences, with a checksum of its tokens."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.pack_documents(table(spark, root, "documents"), tokenizer_file, end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def damaged_turns(turns: DataFrame) -> DataFrame:
    """Conversations with every fault that can be repaired, dealt by a checksum of conversation and turn.

    Of twenty checksums one drops a turn, one empties it, one takes its closing marks, one repeats it and one makes it the user's.
    """
    filled = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    told = F.concat_ws(":", *[F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("conv_id", "turn")])
    dealt = filled.withColumn("damage", F.crc32(told.cast("binary")) % 20).filter("damage != 0")
    text = F.when(F.col("damage") == 1, "").when(F.col("damage") == 2, F.translate("text", ".!?", "")).otherwise(F.col("text"))
    role = F.when(F.col("damage") == 4, "user").otherwise(F.col("role"))
    return dealt.select("conv_id", "turn", role.alias("role"), text.alias("text"), F.explode(F.expr("sequence(1, if(damage = 3, 2, 1))")).alias("copy")).drop("copy")


def repaired_conversations(spark: SparkSession, root: str) -> DataFrame:
    """The faults, edits and repaired digest of every conversation after damage."""
    original = table(spark, root, "conversations").select("conv_id", "turn", "role", "text")
    turns = damaged_turns(original)
    plans = settled(dialogues.plan_repairs(turns))
    found = plans.join(dialogues.repaired_digests(turns, plans), "conv_id")
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return (original.select("conv_id").distinct().join(found, "conv_id", "left")
            .select("conv_id", *counts, F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")))
