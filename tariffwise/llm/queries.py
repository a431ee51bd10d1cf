"""Corpus jobs over a folder of tables: each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffwise.llm import alignment, bpe, decontaminate, exact, jaccard, licenses, lines, quality, secrets, sharding, simhash, urls, whitening
from tariffwise.llm.storage import bound_batches
from tariffwise.sources.tables import scan_table

SHARDS = 8
VOCABULARY = "word_bpe_49k.json"
ALIGNED_VOCABULARIES = "byte_bpe_50k.json", "piece_bpe_32k.model"
WHITENED_COMPONENTS = 16
ACCEPTED_QUALITY = 0.3

#: Sites that are known to be wanted or unwanted.
URL_RULES = (
    urls.Rule("allow", "com", "/"),
    urls.Rule("block", "example.com", "/en/"),
    urls.Rule("allow", "www.example.com", "/en/"),
    urls.Rule("block", "net", "/es/"),
    urls.Rule("block", "net", "/fr/"),
)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest document that near copies link it to."""
    groups = simhash.near_duplicate_groups(scan_table(spark, tables_dir, "documents"), shingle_words=4, max_distance=4)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of equal texts: the document that stays, the group's size and the text's SHA-256."""
    groups = exact.duplicate_groups(scan_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's shard and slot in a reproducible shuffle with equal row counts."""
    content = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    rows = scan_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(content) + 1).cast("long").alias("size"), F.crc32(content).alias("text_crc32")
    )
    placed = sharding.shuffled_shards(rows, ["doc_id", "text_crc32", "size"], SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's likely secrets: counts by kind, their places, and a digest of the general kinds' places."""
    bound_batches(spark)
    documents = scan_table(spark, tables_dir, "documents", ["doc_id", "text"])
    found = documents.select("doc_id", secrets.secret_spans(F.col("text")).alias("found"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s.kind == kind)).cast("long")
    base = F.filter("found", lambda s: s.kind.isin([rule.kind for rule in secrets.BASE_RULES]))
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's licences: places of phrases that name one, and labels found by quoted text as well."""
    found = licenses.licensed_documents(scan_table(spark, tables_dir, "documents", ["doc_id", "text"]))
    return found.select(
        "doc_id",
        "n_words",
        F.col("n_named").alias("n_base"),
        "first_word",
        "last_word",
        F.array_join("named", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page's host, path, the rule that fits its URL and the verdict, learned where no rule fits."""
    return urls.judged_urls(scan_table(spark, tables_dir, "pages", ["page_id", "url"]), URL_RULES)


def held_out_documents(doc_id: str = "doc_id") -> Column:
    """One document in five, by its id, is kept out of training."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's quality score, learned from labelled documents that aren't held out."""
    documents = scan_table(spark, tables_dir, "documents", ["doc_id", "text"])
    score = quality.quality_score(F.col("text"), quality_model(documents, scan_table(spark, tables_dir, "labels")), ACCEPTED_QUALITY)
    return documents.select("doc_id", held_out_documents().alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= ACCEPTED_QUALITY).cast("int")
    )


def quality_model(documents: DataFrame, labels: DataFrame) -> quality.QualityModel | None:
    known = labels.select("doc_id", F.col("quality").alias("label")).filter(~held_out_documents())
    return quality.fit_quality_model(documents, known)


def document_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's number of lines, and the places of those that occur earlier in the corpus, word edits included."""
    found = lines.repeated_lines(scan_table(spark, tables_dir, "documents", ["doc_id", "text"]))
    return found.withColumn("n_dropped", F.size("dropped"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's benchmark passages, copied or paraphrased."""
    documents = scan_table(spark, tables_dir, "documents", ["doc_id", "text"])
    found = decontaminate.with_leaked_items(documents, scan_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", F.col("leaked_items").alias("items")).withColumn("contaminated", F.size("items") > 0)


def vocabulary_path(name: str = VOCABULARY) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's number of tokens, and digests of its token ids and of the text decoded from them."""
    documents = scan_table(spark, tables_dir, "documents", ["doc_id", "text"])
    codec = bpe.BpeCodec.fit(documents, "text", vocabulary_path())
    return documents.select("doc_id", codec.round_trip(F.col("text")).alias("coded")).select("doc_id", "coded.*").select(
        "doc_id",
        F.floor(F.octet_length("ids") / 4).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding's leading whitened components, with its distance from the mean and figures of the fit."""
    embeddings = scan_table(spark, tables_dir, "embeddings", ["vec_id", "embedding"])
    vectors = embeddings.select("vec_id", whitening.grid_vector(F.col("embedding")).alias("x")).filter("x IS NOT NULL")
    fit = whitening.fit_whitening(vectors, "x", WHITENED_COMPONENTS)
    if fit is None:
        columns = "component int, n long, deviation long, whitened double, explained double, identity_error double"
        return vectors.select("vec_id", *(F.lit(None).cast(c.split()[1]).alias(c.split()[0]) for c in columns.split(", ")))
    # Null if a sum of squares is more than a long number holds.
    from_mean = F.zip_with("x", F.lit(fit.sums), lambda x, total: x * fit.count - total)
    deviation = F.aggregate(from_mean, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    rows = vectors.select("vec_id", deviation.alias("deviation"), F.posexplode(fit.whitened(F.col("x"))).alias("at", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(fit.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit(fit.explained.tolist()), F.col("at")).alias("explained"),
        F.lit(fit.identity_error).alias("identity_error"),
    )


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's tokens by two tokenizers: how many, their groups, and how common their links are in the corpus."""
    documents = scan_table(spark, tables_dir, "documents", ["doc_id", "text"])
    aligned = alignment.aligned_texts(documents, "doc_id", "text", *map(vocabulary_path, ALIGNED_VOCABULARIES))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return alignment.link_support(aligned.withColumn("groups_sha256", digest).drop("groups"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's number of word trigrams and the smallest document that links of nearly equal trigram sets reach."""
    return jaccard.similar_documents(scan_table(spark, tables_dir, "documents", ["doc_id", "text"])).withColumnRenamed("n_ngrams", "n_shingles")
