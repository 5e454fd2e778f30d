"""followscope: turn periodic follower/friend snapshots into a change log, on Spark.

A tracked account is polled now and then; each poll records the full list of
its followers (accounts that follow it) and friends (accounts it follows).
This package turns those snapshots into a deduplicated log of follow and
unfollow events for any number of accounts, keeps that log correct when
snapshots arrive late, maintains an account directory from profile lookups,
and offers as-of lookups, reports, graph analytics and data-quality checks.
Everything is expressed as DataFrame / SQL transformations so Catalyst can
push filters into the scans, prune columns and pick join strategies.
"""

__version__ = "0.1.0"
