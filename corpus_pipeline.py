"""Five-stage pipeline that turns raw documents into a tokenised training mix.

Each stage takes a SparkSession, the previous stage's output and the input table directory. Its result is checkpointed
as Parquet in the session's shared directory, so losing an executor recomputes at most part of one stage.
Every stage except the last preserves its input columns. All stages accept empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length

from inkledger.llm.bpe import Tokenizer, decode_tokens, encode_texts
from inkledger.llm.frames import (
    pack_columns,
    checkpoint_and_release_shuffle,
    unpack_columns,
)
from inkledger.llm.language import (
    UNDETERMINED,
    identify_languages,
    train_language_model,
)
from inkledger.llm.lines import drop_common_lines
from inkledger.llm.mixing import resample_documents, word_count
from inkledger.llm.queries import read_table, standard_rates, token_digests
from inkledger.llm.simhash import drop_near_duplicates


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or has an ambiguous language, and fill in missing ``lang``.

    The model is trained on the existing ``lang`` labels. If there are none, the input is returned unchanged.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs
    predictions = identify_languages(pack_columns(docs), model, text="row.text")
    identified_docs = predictions.filter(
        (col("lang_pred") != UNDETERMINED) & ~col("ambiguous")
    )
    return unpack_columns(identified_docs, lang=coalesce("row.lang", "lang_pred"))


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long lines that appear in three or more documents, and update ``n_chars``. No documents are dropped."""
    cleaned_docs = drop_common_lines(docs, min_chars=20, min_documents=3)
    return cleaned_docs.withColumn("n_chars", length("text").cast("long")).to(
        docs.schema.toNullable()
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping the smallest id in each cluster. Empty texts form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Upsample or downsample each source to its weight in the standard mix. Upsampled copies keep the original id."""
    return resample_documents(docs, standard_rates(docs, word_count())).to(
        docs.schema.toNullable()
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as ``token_ids``, with the token count and checksums of the ids and the decoded text."""
    tokenizer = Tokenizer.load()
    decoded_docs = decode_tokens(encode_texts(docs, tokenizer), tokenizer)
    return decoded_docs.select(
        "doc_id", "lang", "source", "token_ids", *token_digests()
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", remove_common_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_to_target_weights),
    ("bpe_encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the tokenised mix."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_and_release_shuffle(stage(spark, docs, sf_dir))
    return docs
