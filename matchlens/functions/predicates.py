"""Who counts as a bot and who counts as a player."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder player ids that bot participants carry instead of a real puuid.
BOT_PUUIDS = ("0", "A_BOT")

# Account id that marks a bot in older documents.
BOT_ACCOUNT_ID = "0"


def is_player_puuid(puuid: Column) -> Column:
    """True for a real player id: non-null and not a bot placeholder."""
    return puuid.isNotNull() & ~puuid.isin(*BOT_PUUIDS)


def is_bot_flag(is_bot: Column) -> Column:
    """The stored bot flag, with a missing flag read as 'not a bot'."""
    return F.coalesce(is_bot, F.lit(False))


def is_bot_account(account_id: Column, is_bot: Column) -> Column:
    """Bot by flag or by the bot account id (older documents lack the flag)."""
    return (account_id == F.lit(BOT_ACCOUNT_ID)).eqNullSafe(True) | is_bot_flag(is_bot)
