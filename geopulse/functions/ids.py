"""User-id resolution across event kinds.

Users share one id space across ``message_from``, ``message_to``, ``reaction_from`` and
``user``; the last two arrive as decimal text and are read with ``try_cast`` so a malformed
id becomes NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_user_id(text) -> Column:
    """Decimal user-id text to ``bigint`` (surrounding blanks allowed); NULL if not an integer."""
    c = F.col(text) if isinstance(text, str) else text
    return F.trim(c).try_cast("bigint")


def sender_or_subscriber() -> Column:
    """Actor of a row: the message sender, else the subscriber. Reactions have none."""
    return F.coalesce(F.col("message_from"), F.col("user"))


def actor_by_kind() -> Column:
    """Actor of a row by its kind: sender, reactor or subscriber."""
    return (
        F.when(F.col("event_type") == "message", F.col("message_from"))
        .when(F.col("event_type") == "reaction", F.col("reaction_from"))
        .when(F.col("event_type") == "subscription", F.col("user"))
    )


def any_actor() -> Column:
    """First non-null of sender, reactor and subscriber, whatever the kind."""
    return F.coalesce(F.col("message_from"), F.col("reaction_from"), F.col("user"))


def pair_left(a, b) -> Column:
    """Larger id of an unordered pair."""
    return F.greatest(F.col(a) if isinstance(a, str) else a, F.col(b) if isinstance(b, str) else b)


def pair_right(a, b) -> Column:
    """Smaller id of an unordered pair."""
    return F.least(F.col(a) if isinstance(a, str) else a, F.col(b) if isinstance(b, str) else b)
