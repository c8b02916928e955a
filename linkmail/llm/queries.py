"""Jobs that run the corpus operators with production settings on a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    expr,
    length,
    lit,
    lower,
    lpad,
    regexp_extract,
    size,
    to_json,
    when,
)

from linkmail.llm.language import LanguageModel, identify_languages
from linkmail.llm.packing import split_into_pieces, pack_pieces
from linkmail.llm.quality import assess_quality
from linkmail.llm.sentence_pieces import SentencePieceModel, round_trip_pieces
from linkmail.llm.shards import write_shards
from linkmail.llm.simhash import find_near_duplicate_groups
from linkmail.llm.tables import read_corpus_table, text_or_empty
from linkmail.llm.token_counts import count_tokens
from linkmail.llm.token_files import read_token_files, write_token_files
from linkmail.llm.tokenizer import Tokenizer, resolve_tokenizer_path
from linkmail.llm.top_k import quantize, top_k_inner_products
from linkmail.llm.url_filter import (
    ALLOW,
    BLOCK,
    SiteRule,
    apply_site_rules,
    classify_urls,
    mine_block_rules,
)
from linkmail.operators.skew import skew_join
from linkmail.workspace import ScratchFolder

WORD_TOKENIZER_FILE = "word_bpe_49k.json"
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
EOS_ID = 2
SEQUENCE_LENGTH = 1024
TOKEN_LIMIT = 2048
NUM_SHARDS = 16
SHINGLE_SIZE = 3
MAX_HAMMING_DISTANCE = 2
QUANTIZATION_SCALE = 64
QUERY_STRIDE = 20
NUM_NEIGHBOURS = 20

SITE_RULES = (
    SiteRule(BLOCK, "net", "/"),
    SiteRule(ALLOW, "example.net", "/en/"),
    SiteRule(BLOCK, "example.com", "/de/"),
    SiteRule(ALLOW, "org", "/fr/"),
)
# Hostname keywords that indicate adult, gambling, drug-selling or advertising content.
BLOCKED_HOST_KEYWORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics, remove non-prose lines and flag the documents to keep."""
    assessed_df = assess_quality(_read_documents(spark, data_dir))
    rule_names = assessed_df.schema["removed_lines"].dataType.names
    removed_counts = {
        f"n_{rule}_lines": col("removed_lines")[rule] for rule in rule_names
    }
    return assessed_df.withColumns(
        {
            **removed_counts,
            "clean_chars": length("clean_text"),
            "clean_crc32": _crc32("clean_text"),
        }
    ).drop("removed_lines", "clean_text")


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as Simple-8b token files, read them back and checksum each document."""
    path = (ScratchFolder(spark) / "tokens").uri
    tokenizer = Tokenizer(resolve_tokenizer_path(WORD_TOKENIZER_FILE))
    write_token_files(_read_documents(spark, data_dir), path, tokenizer, EOS_ID)
    return (
        read_token_files(spark, path).withColumn("ids_crc32", _crc32("ids")).drop("ids")
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as 16 contiguous, byte-balanced shards and return the shard assignments."""
    path = (ScratchFolder(spark) / "shards").uri
    return write_shards(_read_documents(spark, data_dir), path, NUM_SHARDS).select(
        "doc_id",
        "size",
        _crc32(text_or_empty()).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def cached_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document using a fresh cache, and flag documents over the context limit."""
    cache_path = (ScratchFolder(spark) / "counts").uri
    tokenizer = Tokenizer(resolve_tokenizer_path(WORD_TOKENIZER_FILE))
    return count_tokens(_read_documents(spark, data_dir), tokenizer, cache_path).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SimHash fingerprint and near-duplicate group of each document."""
    groups_df = find_near_duplicate_groups(
        _read_documents(spark, data_dir), SHINGLE_SIZE, MAX_HAMMING_DISTANCE
    )
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours of every 20th embedding by quantised inner product."""
    vectors_df = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize(col("embedding"), QUANTIZATION_SCALE).alias("vector")
    )
    queries_df = vectors_df.filter(col("vec_id") % QUERY_STRIDE == 0)
    return top_k_inner_products(queries_df, vectors_df, NUM_NEIGHBOURS)


def language_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on two thirds of the documents and predict spans for all."""
    docs = _read_documents(spark, data_dir)
    held_out = _crc32(col("doc_id").cast("string")) % 3 == 1
    model = LanguageModel.fit(docs.filter(~held_out))
    return identify_languages(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        size("spans").alias("n_spans"),
        to_json("spans").alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page URL using the site rules and rules mined from labelled URLs."""
    pages = read_corpus_table(spark, data_dir, "pages")
    examples_df = build_url_examples(
        pages, read_corpus_table(spark, data_dir, "labels")
    )
    return classify_urls(pages, SITE_RULES, mine_block_rules(examples_df))


def build_url_examples(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``(url, blocked)`` from the first matching source; ``blocked`` is null if none match.

    In priority order, the sources are the site rules, blocked hostname keywords, and the label of
    the document whose id ends the URL path. A low-quality or toxic label marks the URL as blocked.
    """
    doc_id = regexp_extract("path", r"/(\d+)(?:/|\.html?)?$", 1).try_cast("bigint")
    site_verdicts_df = apply_site_rules(pages, SITE_RULES).withColumn("doc_id", doc_id)
    is_bad = expr("bool_or(quality = 0 OR toxic = 1)")
    doc_labels_df = labels.groupBy("doc_id").agg(is_bad.alias("is_bad"))
    has_blocked_keyword = col("host").rlike(
        rf"\b(?:{'|'.join(BLOCKED_HOST_KEYWORDS)})\b"
    )
    blocked = coalesce(
        col("verdict") == BLOCK, when(has_blocked_keyword, True), "is_bad"
    )
    return skew_join(
        site_verdicts_df, doc_labels_df, ["doc_id"], spread_by=["page_id"], how="left"
    ).select("url", blocked.alias("blocked"))


def sentence_piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids, decode them and compare with the original text."""
    model = SentencePieceModel(resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE))
    return round_trip_pieces(_read_documents(spark, data_dir), model).select(
        "doc_id",
        "ids",
        size("ids").cast("bigint").alias("n_tokens"),
        _crc32("decoded").alias("decoded_crc32"),
        "lossless",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the tokenised corpus into 1,024-token sequences and return each piece's position."""
    return compute_packing_layout(_read_documents(spark, data_dir))


def compute_packing_layout(docs: DataFrame) -> DataFrame:
    """Return each document piece's packed position, with a checksum in place of its token ids."""
    tokenizer = Tokenizer(resolve_tokenizer_path(BYTE_TOKENIZER_FILE))
    pieces_df = split_into_pieces(docs, tokenizer, EOS_ID, SEQUENCE_LENGTH)
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", _crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _crc32(column: Column | str) -> Column:
    return crc32((col(column) if isinstance(column, str) else column).cast("binary"))
