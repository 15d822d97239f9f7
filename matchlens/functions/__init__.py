"""Column expressions shared by the operators."""

from matchlens.functions.predicates import (
    BOT_PUUIDS,
    is_bot_flag,
    is_bot_account,
    is_player_puuid,
)

__all__ = [
    "BOT_PUUIDS",
    "is_bot_flag",
    "is_bot_account",
    "is_player_puuid",
]
