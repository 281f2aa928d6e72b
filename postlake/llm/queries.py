"""Queries that apply each operator to a full corpus, given a Spark session and a corpus directory.

Where all or part of a result can be expressed in SQL, the reference SQL is defined next to the
query. It targets DuckDB and expects views named after the tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.llm import captures, mixing, quality, warc
from postlake.llm.columns import nested_literal
from postlake.llm.corpus import Corpus
from postlake.llm.decontamination import mark_leaks
from postlake.llm.jaccard import JaccardJoin
from postlake.llm.language import identify_language, train_language_model
from postlake.llm.license_rules import FAMILY_NAMES, SIGNATURES
from postlake.llm.licenses import scan_licenses
from postlake.llm.pii import replace_entities
from postlake.llm.sentence_spans import remove_repeated_spans
from postlake.llm.toxicity import score_toxicity, train_toxicity_model
from postlake.runtime.scratch import scratch_folder

SECRET_CONFIG_KEY = "spark.postlake.surrogates.secret"
TOXICITY_THRESHOLD = 0.3
LOW_QUALITY = "low_quality"


def get_surrogate_secret(spark: SparkSession) -> str:
    """Read the secret from :data:`SECRET_CONFIG_KEY`. The default is public and for testing only."""
    return spark.conf.get(SECRET_CONFIG_KEY, "trial run")


def fit_balanced_mixture(corpus: Corpus, docs: DataFrame) -> mixing.Mixture:
    """Fit sampling rates for ``docs`` that give every language an equal number of tokens.

    Low-quality text gets zero weight. Domains are learned from the corpus's labelled documents.
    """
    domain = F.when(F.col("quality") == 0, LOW_QUALITY).otherwise(F.col("lang"))
    model = mixing.train_domain_model(corpus.labelled.withColumn("domain", domain))
    weights = {name: float(name != LOW_QUALITY) for name in model.domains}
    return mixing.fit_mixture(docs, model, weights)


def _in_fold(fold: int, n_folds: int) -> Column:
    """Check whether a document is in the holdout fold. Hashing the id keeps the split stable."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def pii_surrogates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace PII with surrogates and return doc_id, text, and the replacement count and kinds."""
    replaced = replace_entities(
        Corpus(spark, sf_dir).documents, get_surrogate_secret(spark)
    )
    kinds = F.array_join("replaced_kinds", ",").alias("replaced_kinds")
    return replaced.select("doc_id", "text", "n_replaced", kinds)


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), compared AS (
    SELECT *, CASE WHEN payload_bytes >= 100
                   THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id)
              END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM compared
"""


def warc_captures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every page to WARC archives, read them back and summarise the assembled captures.

    Returns page_id, the size and SHA-256 of the full payload, the record type (response or
    revisit), and the page that a revisit refers to. Page ids come from the metadata records.
    """
    archive_dir = f"{scratch_folder(spark, 'archives').path}/pages"
    warc.write_archives(Corpus(spark, sf_dir).pages, archive_dir)
    records = warc.read_records(spark, archive_dir).drop("file", "payload")
    resolved = captures.resolve_revisits(captures.assemble_captures(records))

    def extract_page_id(metadata_col: str) -> Column:
        return captures.field_value(F.col(metadata_col), warc.PAGE_ID_FIELD).cast(
            "long"
        )

    def resolve_payload_field(name: str) -> Column:
        return F.coalesce(f"original.response.{name}", f"response.{name}").alias(name)

    return resolved.select(
        extract_page_id("metadata").alias("page_id"),
        resolve_payload_field("payload_bytes"),
        resolve_payload_field("payload_digest"),
        "response.record_type",
        extract_page_id("original.metadata").alias("refers_to"),
    )


LICENSE_FAMILY_PLACES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM texts
), places AS (
    SELECT doc_id, place, CASE
        WHEN word IN ('mit', 'apache') AND lead(word) OVER onward = 'license' THEN word
        WHEN word = 'general' AND lead(word) OVER onward = 'public'
             AND lead(word, 2) OVER onward = 'license' THEN 'gpl' END AS label
    FROM numbered WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY label IS NOT NULL
)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base,
       min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN places USING (doc_id)
GROUP BY ALL
"""


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's licence ``labels``, ``score`` and mentions of three licence families.

    ``n_base`` counts mentions of the MIT, Apache or General Public License, even where they overlap
    a more specific detection. ``first_word`` and ``last_word`` are the start offsets of the first
    and last mention. ``base_labels`` lists their labels, which are also included in ``labels``.
    """
    scanned = scan_licenses(Corpus(spark, sf_dir).documents.select("doc_id", "text"))
    family_rule_ids = [SIGNATURES.index(signature) for signature in FAMILY_NAMES]
    family_matches = F.filter(
        "detections", lambda detection: detection["rule"].isin(family_rule_ids)
    )

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    return scanned.select(
        "doc_id",
        "n_words",
        F.size(family_matches).cast("long").alias("n_base"),
        F.array_min(family_matches["first_word"]).cast("long").alias("first_word"),
        F.array_max(family_matches["first_word"]).cast("long").alias("last_word"),
        format_labels(family_matches["label"]).alias("base_labels"),
        format_labels(F.concat(family_matches["label"], "licenses")).alias("labels"),
        "score",
    )


def mixture_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's ``rate`` and sampled ``copies`` under :func:`fit_balanced_mixture`.

    Also includes the token count, the most likely ``domain`` and its ``posterior``, and all
    ``posteriors`` as a JSON object.
    """
    corpus = Corpus(spark, sf_dir)
    mixture = fit_balanced_mixture(corpus, corpus.documents)
    domains = nested_literal(mixture.model.domains, "array<string>")
    max_posterior = F.array_max("posteriors")
    top_domain = F.get(
        domains, (F.array_position("posteriors", max_posterior) - 1).cast("int")
    )
    return mixing.assign_rates(corpus.documents, mixture).select(
        "doc_id",
        "source",
        "n_tokens",
        F.when(max_posterior > 0, top_domain).alias("domain"),
        max_posterior.alias("posterior"),
        F.to_json(F.map_from_arrays(domains, "posteriors")).alias("posteriors"),
        "rate",
        "copies",
    )


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, with 20% ``held_out`` from training for evaluation."""
    docs = Corpus(spark, sf_dir).documents.withColumn("held_out", _in_fold(0, 5))
    model = train_language_model(docs.filter(~F.col("held_out")))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's ``contaminated`` flag, matched items and minimum edit distance."""
    corpus = Corpus(spark, sf_dir)
    return mark_leaks(corpus.documents, corpus.benchmark).select(
        "doc_id",
        "contaminated",
        F.size("leaks").cast("long").alias("n_items"),
        F.array_join(F.col("leaks.item_id").cast("array<string>"), ",").alias("items"),
        F.array_min("leaks.edits").alias("fewest_edits"),
    )


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return JaccardJoin(Corpus(spark, sf_dir).documents).classes_and_links()


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity, with 25% ``held_out`` from training for evaluation.

    ``predicted`` uses a fixed global threshold, while ``flagged`` uses a per-language threshold.
    """
    corpus = Corpus(spark, sf_dir)
    held_out = _in_fold(2, 4)
    model = train_toxicity_model(corpus.labelled.filter(~held_out))
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(corpus.documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "threshold", "flagged"
    )


TEXT_COUNTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
           list_filter(string_split(coalesce(text, ''), chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS five
    FROM numbered
), repeated AS (
    SELECT doc_id, place FROM windows WHERE len(five) = 5
    QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT word) AS total
    FROM (SELECT doc_id, unnest(range(place, place + 5)) AS word FROM repeated) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       coalesce(length(array_to_string(words, '')), 0) AS word_chars, n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(total, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text counts and ``kept`` flag.

    ``base_failed`` flags documents that are too short or too repetitive, regardless of other rules.
    """
    annotated = quality.annotate_quality(Corpus(spark, sf_dir).documents)
    failed = quality.TOO_FEW_WORDS.rejects(
        annotated
    ) | quality.REPEATED_PHRASES.rejects(annotated)
    return annotated.select(
        "doc_id", *quality.COUNT_COLUMNS, failed.alias("base_failed"), "kept"
    )


def sentence_span_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove duplicate passages and report the spans and characters removed per document."""
    deduplicated = remove_repeated_spans(Corpus(spark, sf_dir).documents)
    n_removed = F.size("removed_spans").cast("long").alias("n_removed_spans")
    return deduplicated.select("doc_id", "text", n_removed, "removed_chars")


ALL = (
    quality_verdicts,
    near_duplicate_classes,
    sentence_span_dedup,
    benchmark_leaks,
    pii_surrogates,
    language_id,
    toxicity_scores,
    license_scan,
    mixture_rates,
    warc_captures,
)
