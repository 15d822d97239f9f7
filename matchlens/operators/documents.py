"""The document store: whole match documents, with every field they came with.

The typed store has a column for what the statistics need.  This one keeps a document as it is, so runes, missions and
scores of upgraded documents can be read back, and what a document must look like is learned from the stored ones.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.operators import migrate
from matchlens.session import ensure_checkpoint_dir, materialize
from matchlens.sources.legacy import documents, parse_legacy_documents

TASK_BYTES = 32 << 20  # text of an export that one task upgrades


@dataclass
class DocumentImport:
    """What an import gives: the next ``store`` (``origin``, ``seq``, ``document``), ``rejects`` (``seq``, ``reason``,
    ``line``), an ``outcome`` for every line, and ``violations`` of what stored documents look like."""

    store: DataFrame
    rejects: DataFrame
    outcomes: DataFrame
    violations: DataFrame


def has_a_human(docs: DataFrame) -> DataFrame:
    """Documents with a participant that is not flagged as a bot."""
    bots = F.transform(
        F.try_variant_get("doc", "$.participants", "array<variant>"), lambda p: F.try_variant_get(p, "$.isBot", "boolean")
    )
    return docs.where(F.coalesce(F.exists(bots, lambda b: ~F.coalesce(b, F.lit(False))), F.lit(False)))


def read_rejecting(raw: DataFrame) -> DataFrame:
    """Every line with its document, or the reason why it is left out: ``seq``, ``doc``, ``reason``, ``line``.

    Each line is parsed once; all later steps read what is written here.
    """
    # Upgrading documents takes far longer than reading them, so even a small file is spread over all cores, and a large
    # one over so many tasks that none gets more than its share of text.
    raw = raw.select("seq", "doc")
    size = raw.agg(F.sum(F.octet_length("doc")).alias("size")).first()["size"] or 0
    tasks = max(raw.sparkSession.sparkContext.defaultParallelism, -(-size // TASK_BYTES))
    raw = raw.repartition(tasks) if raw.rdd.getNumPartitions() < tasks else raw
    parsed = parse_legacy_documents(raw.withColumn("line", F.col("doc")), "line")
    garbage = migrate.garbage_reason(F.try_variant_get("parsed", "$", "map<string,variant>"))
    reason = F.coalesce("reason", F.when(F.col("ok"), F.concat(F.lit("garbage:"), garbage)))
    lines = parsed.select("seq", F.col("parsed").alias("doc"), reason.alias("reason"), F.when(reason.isNotNull(), F.col("line")).alias("line"))
    return lines.checkpoint()


def expected_fields(stored: DataFrame) -> DataFrame:
    """The fields of stored documents and their types, as :func:`matchlens.operators.migrate.validate_schema` takes
    them: the last value of a field decides, and every field is expected everywhere."""
    return migrate.infer_field_types(stored).withColumn("nullable", F.lit(False))


def import_documents(store: DataFrame, export: DataFrame, platforms: DataFrame, champions: DataFrame) -> DocumentImport:
    """Adds the documents of a legacy export to a document store; both come as ``seq`` and ``doc``, a JSON text.

    Stored documents of bots only, or of nobody, leave first.  Then every line of the export is upgraded, and added in
    order of arrival unless the store holds its id, match id, platform and continent, or an added line has its id.
    Violations are reported and stop nothing.
    """
    spark = store.sparkSession
    ensure_checkpoint_dir(spark)
    # Checkpoints keep the kinds of numbers in documents; Parquet files would turn 1 into 1.0 where another has 2.5.
    stored = documents(store).checkpoint()
    kept = has_a_human(stored)
    lines = read_rejecting(export)
    upgraded = migrate.normalize_documents(lines.where("reason is null").select("seq", "doc"), platforms, champions)
    upgraded = upgraded.checkpoint()
    keys = migrate.document_keys(kept.select("seq", F.try_variant_get("doc", "$", "map<string,variant>").alias("m")))
    decided = materialize(migrate.dedup_legacy(upgraded, keys).select("seq", "outcome"), "import-outcomes")
    added = upgraded.join(decided.where("outcome = 'inserted'"), "seq", "left_semi")
    rejects = lines.where("reason is not null").select("seq", "reason", "line")
    return DocumentImport(
        store=kept.select(F.lit("store").alias("origin"), "seq", F.col("doc").alias("document")).unionByName(
            added.select(F.lit("legacy").alias("origin"), "seq", F.to_variant_object("m").alias("document"))
        ),
        rejects=rejects,
        outcomes=decided.unionByName(rejects.select("seq", F.col("reason").alias("outcome"))),
        violations=migrate.validate_schema(upgraded, expected_fields(stored), migrate.allowances(spark)),
    )
