"""Predefined report queries for the corpus operators, each a function of ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.llm.curriculum import assign_round_robin_schedules, plan_curriculum
from wickline.llm.decontamination import find_benchmark_matches
from wickline.llm.language_id import identify_languages, learn_profiles
from wickline.llm.licenses import find_licenses
from wickline.llm.near_duplicates import find_near_duplicates
from wickline.llm.prefix_trie import NODE_KEY, TOTAL_COLUMNS, PrefixTrie, collect_turns
from wickline.llm.quality import apply_quality_rules
from wickline.llm.repeated_spans import remove_repeated_spans
from wickline.llm.secret_scan import SECRET_PATTERNS, find_secrets
from wickline.llm.tables import read_table
from wickline.llm.token_store import TokenStore
from wickline.llm.tokenizing import Encoder
from wickline.llm.toxicity import fit_toxicity_model, score_toxicity
from wickline.llm.whitening import quantize_vector, whiten_embeddings
from wickline.session import create_scratch_dir

EOS_TOKEN_ID = 2
TOXICITY_THRESHOLD = 0.7
# Scale and zero point for fixed-point embedding quantization, and the number of components to report.
QUANTIZATION_PARAMS = (1024, 100_000)
WHITENING_COMPONENTS = 8


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap: matched word count, matched items and longest match."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids = F.array_sort(F.array_distinct("matches.item_id"))
    return find_benchmark_matches(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        _count(item_ids).alias("n_items"),
        _digest(item_ids).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.coalesce(F.array_max("matches.length"), F.lit(0)).alias("longest_match"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth from training. Null ids are in neither split."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(5) == 0
    predictions = identify_languages(
        docs.select("doc_id", "text"), learn_profiles(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store in id order, then read them back by key and report their checksums."""
    docs = read_table(spark, data_dir, "documents")
    encoder = Encoder(EOS_TOKEN_ID, parse_special_tokens=True)
    return store_checksums(
        spark, TokenStore.write(docs, create_scratch_dir(spark, "tokens"), encoder)
    )


def store_checksums(spark: SparkSession, store: TokenStore) -> DataFrame:
    """Fetch every document through the store's index and report its offset, length and token id checksum."""
    fetched = store.fetch(store.keys(spark))
    return fetched.select(
        "doc_id",
        "start",
        "n_tokens",
        F.crc32("token_ids").alias("ids_crc32"),
        "occurrence",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon trained on two thirds of the labels and no seed terms."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _assign_fold(3) == 1
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out), seeds=()
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "toxic_weight"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets as ``kind:start:end``, with counts and a digest of known-pattern matches."""
    kinds = [pattern.kind for pattern in SECRET_PATTERNS]

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*selected_kinds))

    def format_spans(secrets: Column) -> Column:
        return F.transform(
            secrets,
            lambda secret: F.concat_ws(
                ":", secret["kind"], secret["start"], secret["end"]
            ),
        )

    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(_count(filter_by_kind(kind)).alias(f"n_{kind}") for kind in kinds),
        _digest(format_spans(filter_by_kind(*kinds))).alias("base_sha256"),
        F.array_join(format_spans(F.col("secrets")), ",").alias("spans"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using five-word shingles and a 0.8 similarity threshold."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's length, repetition and boilerplate metrics, and whether it passes the quality filter."""
    evaluated = apply_quality_rules(
        read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    )
    return evaluated.drop("text", "source", "clean_text")


def curriculum_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is sampled with round-robin source weights 1, 2 and 3, ordered by first use."""
    docs = read_table(spark, data_dir, "documents")
    plan = plan_curriculum(docs, assign_round_robin_schedules(docs))
    first = F.array_min("positions").alias("first_position")
    last = F.array_max("positions").alias("last_position")
    report = plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", first, last
    )
    return report.orderBy(F.asc_nulls_last("first_position"), "doc_id")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where each document mentions a license family, and the labels of all its license statements."""
    mentions = F.filter("licenses", lambda statement: statement["is_mention"])

    def format_labels(statements: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(statements["label"])), ",")

    return find_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        _count(mentions).alias("n_base"),
        F.array_min(mentions["start"]).alias("first_word"),
        F.array_max(mentions["start"]).alias("last_word"),
        format_labels(mentions).alias("base_labels"),
        format_labels(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max("licenses.score"), F.lit(0.0)).alias("score"),
    )


def whitened_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top whitened components of each quantized embedding, with their explained variance ratios.

    ``deviation`` is the squared distance from the mean, scaled by ``n`` squared to make it an exact integer. It is
    null if it overflows 64 bits.
    """
    quantized = quantize_vector("embedding", *QUANTIZATION_PARAMS).alias("x")
    result = whiten_embeddings(
        read_table(spark, data_dir, "embeddings").select("vec_id", quantized),
        "x",
        WHITENING_COMPONENTS,
    )
    whitened_df = result.rows.withColumn(
        "deviation", result.model.moments.scaled_deviation("x")
    )
    return whitened_df.select(
        "vec_id", "deviation", F.posexplode("whitened").alias("index", "whitened")
    ).select(
        "vec_id",
        (F.col("index") + 1).alias("component"),
        F.lit(result.model.moments.weight).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit(result.model.explained), "index").alias("explained"),
        F.lit(result.identity_error()).alias("identity_error"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in long substrings duplicated from an earlier document, and hash the remainder."""
    return remove_repeated_spans(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        _count("removed").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each conversation prefix, how many conversations share it, and the words saved by sharing it."""
    return trie_report(
        PrefixTrie.build(collect_turns(read_table(spark, data_dir, "conversations")))
    )


def trie_report(trie: PrefixTrie) -> DataFrame:
    """Return the trie's nodes, each with a digest of the ids of the conversations that end there."""
    digest = F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    nodes = trie.nodes.join(trie.ending_digests(), list(NODE_KEY), "left")
    return nodes.select(*NODE_KEY, "parent_conv_id", *TOTAL_COLUMNS, digest)


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds


def _count(items: Column | str) -> Column:
    return F.size(items).cast("long")


def _digest(texts: Column) -> Column:
    return F.sha2(F.array_join(texts, ","), 256)
