"""Corpus queries. Each takes a Spark session and a data directory and applies one operator to a whole table.

Queries that can be expressed in SQL are followed by a DuckDB reference query, which the tests compare them against.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, lower, lpad, sha2

from inkledger.llm.bpe import Tokenizer, decode_tokens, encode_texts
from inkledger.llm.frames import checkpoint_and_release_shuffle
from inkledger.llm.language import identify_languages, train_language_model
from inkledger.llm.lines import drop_common_lines
from inkledger.llm.mixing import (
    resample_documents,
    compute_repetition_rates,
    compute_source_sizes,
    assign_round_robin_weights,
    word_count,
)
from inkledger.llm.neighbour_graph import build_graph
from inkledger.llm.neighbour_search import find_nearest_neighbours
from inkledger.llm.simhash import group_near_duplicates
from inkledger.llm.toxicity import score_toxicity, train_toxicity_model
from inkledger.operators.joins import lookup_join


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def fold(num_folds: int) -> Column:
    """Assign each ``doc_id`` to a fold using CRC-32, so splits are reproducible across runs and tools."""
    return crc32(col("doc_id").cast("string")) % num_folds


def token_digests() -> list[Column]:
    """Return columns for the token count and the SHA-256 checksums of ``token_ids`` and the ``decoded`` bytes."""
    return [
        F.size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and checksums of both outputs."""
    tokenizer = Tokenizer.load()
    encoded_df = encode_texts(read_table(spark, data_dir, "documents"), tokenizer)
    return decode_tokens(encoded_df, tokenizer).select("doc_id", *token_digests())


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long lines shared by three or more documents, returning line counts and a cleaned-text checksum."""
    cleaned_df = drop_common_lines(
        read_table(spark, data_dir, "documents"), min_chars=20, min_documents=3
    )
    return cleaned_df.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


COMMON_LINE_REMOVAL_SQL = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, unnest(parts) AS line, unnest(range(len(parts))) AS place FROM split),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines
),
common AS (
    SELECT line_key, max(doc_id) AS keeper FROM keyed WHERE length(line_key) >= 20
    GROUP BY line_key HAVING count(DISTINCT doc_id) >= 3
),
judged AS (SELECT *, coalesce(doc_id <> keeper, false) AS dropped FROM keyed LEFT JOIN common USING (line_key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def standard_rates(docs: DataFrame, size: Column) -> DataFrame:
    """Compute rates for the standard mix: round-robin weights (3, 1, 2), a 150% budget and a maximum rate of 2."""
    return compute_repetition_rates(
        assign_round_robin_weights(compute_source_sizes(docs, size), (3, 1, 2)),
        budget=1.5,
        max_rate=2,
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the standard mix and return each document's sampled word count alongside its source's target size."""
    docs = checkpoint_and_release_shuffle(
        read_table(spark, data_dir, "documents").select(
            "doc_id", "source", word_count().alias("size")
        )
    )
    rates = standard_rates(docs, col("size"))
    sampled_sizes = (
        resample_documents(docs, rates)
        .groupBy("doc_id")
        .agg(F.sum("size").alias("taken"))
    )
    return (
        lookup_join(
            lookup_join(docs, rates, "source", match_nulls=True),
            sampled_sizes,
            "doc_id",
            match_nulls=True,
        )
        .select("doc_id", "size", "source_size", "target", "taken")
        .fillna({"taken": 0})
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on 75% of the documents and predict the language of every document."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", fold(4).eqNullSafe(2)
    )
    predictions = identify_languages(
        docs, train_language_model(docs.filter("not held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "ambiguous")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component, using a Hamming radius of 3."""
    groups = group_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=3, radius=3
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the five nearest neighbours of each vector whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        build_graph(vectors), vectors.filter(col("vec_id") % 50 == 0), k=5
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on 80% of the labels and score every document."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = fold(5).eqNullSafe(0)
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted_label = (col("score") >= 0.5).cast("int")
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        predicted_label.alias("predicted"),
    )
