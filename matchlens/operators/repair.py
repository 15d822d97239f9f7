"""Repairs of the stored matches: bot purge, id alignment, puuid backfill and re-keying.

Each repair returns the next version of the store (to be written to a new
location) plus the per-row or per-participant findings; participant order is
always kept when arrays are rebuilt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlens.functions.predicates import BOT_ACCOUNT_ID
from matchlens.operators.facts import explode_participants
from matchlens.operators.filters import prune_matches
from matchlens.session import materialize


def _keeps_a_human(matches: DataFrame) -> Column:
    return F.exists(F.col("participants.isBot"), lambda b: ~F.coalesce(b, F.lit(False)))


def purge_all_bot_matches(matches: DataFrame) -> DataFrame:
    """Stored rows that stay: at least one participant not flagged a bot (a null flag is not a bot).

    Rows with an empty or missing participant list are purged too.
    """
    return matches.where(F.coalesce(_keeps_a_human(matches), F.lit(False)))


def purged_rows(matches: DataFrame) -> DataFrame:
    """Stored rows the purge removes."""
    return matches.where(~F.coalesce(_keeps_a_human(matches), F.lit(False)))


def align_match_ids(matches: DataFrame) -> DataFrame:
    """Sets ``id`` to ``matchId`` where both exist and differ."""
    differs = F.col("matchId").isNotNull() & F.col("id").isNotNull() & (F.col("id") != F.col("matchId"))
    return matches.withColumn("id", F.when(differs, F.col("matchId")).otherwise(F.col("id")))


def _is_bot(account: Column, flag: Column) -> Column:
    return F.coalesce(account == F.lit(BOT_ACCOUNT_ID), F.lit(False)) | F.coalesce(flag, F.lit(False))


def account_puuid_map(matches: DataFrame) -> DataFrame:
    """Account id -> puuid learned from non-bot participants carrying both; the latest (seq, slot) wins."""
    parts = explode_participants(matches, ["account_id", "puuid", "is_bot"])
    usable = parts.where(
        ~_is_bot(F.col("account_id"), F.col("is_bot"))
        & (F.coalesce(F.length("account_id"), F.lit(0)) > 0)
        & (F.coalesce(F.length("puuid"), F.lit(0)) > 0)
    )
    return usable.groupBy("account_id").agg(F.max_by("puuid", F.struct("seq", "slot")).alias("puuid"))


def count_missing_puuids(matches: DataFrame) -> DataFrame:
    """Number of stored rows with at least one non-bot participant lacking a puuid."""
    leaves = F.arrays_zip(
        F.col("participants.accountId").alias("a"), F.col("participants.isBot").alias("b"),
        F.col("participants.puuid").alias("p"),
    )
    missing = F.exists(leaves, lambda x: ~_is_bot(x["a"], x["b"]) & x["p"].isNull())
    return matches.agg(F.count_if(F.coalesce(missing, F.lit(False))).alias("matches"))


def _unique_directory_key(directory: DataFrame, key: str) -> DataFrame:
    """Directory keys (per platform) held by exactly one row with a non-empty puuid; empty keys never match."""
    d = directory.where(F.coalesce(F.length(key), F.lit(0)) > 0)
    agg = d.groupBy("platform", key).agg(F.count(F.lit(1)).alias("_n"), F.max("puuid").alias("_puuid"))
    return agg.where((F.col("_n") == 1) & (F.coalesce(F.length("_puuid"), F.lit(0)) > 0)).select(
        F.col("platform").alias(f"_{key}_platform"), F.col(key).alias(f"_{key}_key"), F.col("_puuid").alias(f"_{key}_puuid")
    )


def backfill_sources(matches: DataFrame, directory: DataFrame, platforms: DataFrame) -> DataFrame:
    """Per non-bot participant without a puuid: the filled puuid and its source, or nulls when all miss.

    Sources in order: ``learned`` (account map from the store), then directory
    rows on the match's platform by ``account`` id, ``summoner`` id and ``name``.
    Every lookup is a left join on a key made unique first.
    """
    parts = explode_participants(
        matches, ["account_id", "summoner_id", "summoner_name", "puuid", "is_bot"], match_columns=("seq", "platform")
    ).where(~_is_bot(F.col("account_id"), F.col("is_bot")) & F.col("puuid").isNull())
    # A platform may serve several regions; the directory's rows of all of them count.
    directory = directory.join(platforms.select("region", "platform").distinct(), "region")
    learned = account_puuid_map(matches).select(F.col("account_id").alias("_l_key"), F.col("puuid").alias("_l_puuid"))
    parts = parts.join(learned, parts["account_id"] == learned["_l_key"], "left")
    for column, key in (("account_id", "account_id"), ("summoner_id", "summoner_id"), ("summoner_name", "name")):
        look = _unique_directory_key(directory, key)
        parts = parts.join(
            look,
            (parts["platform"] == look[f"_{key}_platform"]) & (parts[column] == look[f"_{key}_key"]),
            "left",
        )
    source = (
        F.when(F.col("_l_puuid").isNotNull(), "learned")
        .when(F.col("_account_id_puuid").isNotNull(), "account")
        .when(F.col("_summoner_id_puuid").isNotNull(), "summoner")
        .when(F.col("_name_puuid").isNotNull(), "name")
    )
    puuid = F.coalesce("_l_puuid", "_account_id_puuid", "_summoner_id_puuid", "_name_puuid")
    return parts.select("seq", "slot", puuid.alias("puuid"), source.alias("source"))


def apply_participant_updates(
    matches: DataFrame, updates: DataFrame, fields: dict[str, str], keep_on_null: bool = True
) -> DataFrame:
    """Rewrites participant fields from ``updates`` rows keyed by (seq, slot), keeping participant order.

    ``fields`` maps participant field -> update column.  With ``keep_on_null``
    a null update keeps the stored value; otherwise any update row replaces
    it.  Only rows with updates are joined; the rest pass through unchanged.
    """
    per_match = updates.groupBy("seq").agg(
        F.map_from_entries(F.collect_list(F.struct("slot", F.struct(*[F.col(c) for c in fields.values()])))).alias("_u")
    )
    joined = matches.join(per_match, "seq", "left")

    def rewrite(p: Column, i: Column) -> Column:
        u = F.element_at(F.col("_u"), i)
        out = p
        for field, col in fields.items():
            new = F.coalesce(u[col], p[field]) if keep_on_null else F.when(u.isNotNull(), u[col]).otherwise(p[field])
            out = out.withField(field, new)
        return out

    fixed = F.when(F.col("_u").isNull(), F.col("participants")).otherwise(F.transform("participants", rewrite))
    return joined.withColumn("participants", fixed).drop("_u").select(*matches.columns)


def backfill_puuids(matches: DataFrame, directory: DataFrame, platforms: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fills absent puuids; returns ``(next store, per-participant sources)``."""
    sources = backfill_sources(matches, directory, platforms)
    hits = sources.where(F.col("puuid").isNotNull())
    return apply_participant_updates(matches, hits, {"puuid": "puuid"}), sources


def rekey_outcomes(matches: DataFrame, payloads: DataFrame, staged: DataFrame | None = None) -> DataFrame:
    """``seq``, ``id``, ``platform`` and ``outcome`` of every stored row, decided on keys alone.

    ``staged``: a row of ``staged`` has the same id.  ``renewed``: a body with the same id and platform was fetched.
    ``remapped``: all others.
    """
    fetched = payloads.select(F.col("id").alias("_id"), F.col("platform").alias("_platform"), F.lit(True).alias("_new")).distinct()
    keys = matches.select("seq", "id", "platform")
    keys = keys.join(fetched, (keys["id"] == fetched["_id"]) & (keys["platform"] == fetched["_platform"]), "left")
    if staged is None:
        keys = keys.withColumn("_done", F.lit(False))
    else:
        done = staged.select(F.col("id").alias("_staged_id"), F.lit(True).alias("_done")).distinct()
        keys = keys.join(done, keys["id"] == done["_staged_id"], "left")
    outcome = F.when(F.col("_done"), "staged").when(F.col("_new"), "renewed").otherwise("remapped")
    return keys.select("seq", "id", "platform", outcome.alias("outcome"))


def rekey_matches(
    matches: DataFrame, payloads: DataFrame, directory: DataFrame, platforms: DataFrame, staged: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Moves stored matches to the current id space; returns ``(rows for the new store, outcome per stored row)``.

    A row with a fetched body (same id and platform) is ``renewed`` with that
    body pruned.  Otherwise it is ``remapped``: each participant found by exact
    name in the directory rows of the match platform's regions (exactly one
    row) takes that row's summoner and account ids, and the row is marked as
    partially migrated; puuids never change.

    ``staged`` holds the rows that an earlier, unfinished run has moved.  Stored rows with the id of any of them are
    skipped and are not among the new rows.
    """
    decided = materialize(rekey_outcomes(matches, payloads, staged), "rekey-outcomes")
    bodies = prune_matches(payloads.dropDuplicates(["id", "platform"]))
    renewed = bodies.join(decided.where("outcome = 'renewed'").select("seq", "id", "platform"), ["id", "platform"])
    remapped = decided.where("outcome = 'remapped'").select("seq")

    names = (
        directory.join(platforms.select("region", "platform").distinct(), "region")
        .groupBy(F.col("platform").alias("_platform"), F.col("name").alias("_name"))
        .agg(F.count(F.lit(1)).alias("_n"), F.max(F.struct("summoner_id", "account_id")).alias("_ids"))
        .where(F.col("_n") == 1)
    )
    parts = explode_participants(matches, ["summoner_name"], match_columns=("seq", "platform")).join(remapped, "seq", "left_semi")
    looked = parts.join(
        names, (parts["platform"] == names["_platform"]) & (parts["summoner_name"] == names["_name"]), "left"
    ).select("seq", "slot", F.col("_ids.summoner_id").alias("summoner_id"), F.col("_ids.account_id").alias("account_id"),
             F.col("_n").isNotNull().alias("resolved"))
    moved = apply_participant_updates(
        matches.join(remapped, "seq", "left_semi"), looked.where("resolved"),
        {"summonerId": "summoner_id", "accountId": "account_id"}, keep_on_null=False,
    )
    new_rows = renewed.select(*matches.columns).withColumn("partial_migration", F.lit(False)).unionByName(
        moved.withColumn("partial_migration", F.lit(True))
    )
    counts = looked.groupBy("seq").agg(
        F.count_if("resolved").alias("remapped"), F.count_if(~F.col("resolved")).alias("unresolved")
    )
    outcomes = decided.join(counts, "seq", "left").select(
        "seq", "id", "outcome",
        F.coalesce("remapped", F.lit(0)).alias("remapped"), F.coalesce("unresolved", F.lit(0)).alias("unresolved"),
    )
    return new_rows, outcomes


def rekey_summary(outcomes: DataFrame) -> DataFrame:
    """Four counters: staged and renewed count stored rows; remapped and unresolved count participants."""
    return outcomes.agg(
        F.count_if(F.col("outcome") == "staged").alias("staged"),
        F.count_if(F.col("outcome") == "renewed").alias("renewed"),
        F.coalesce(F.sum("remapped"), F.lit(0)).cast("long").alias("remapped"),
        F.coalesce(F.sum("unresolved"), F.lit(0)).cast("long").alias("unresolved"),
    )
