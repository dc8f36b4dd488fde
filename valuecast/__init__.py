"""valuecast: Spark DataFrame operators for player-value analytics.

The library turns raw activity tables of a betting site (finance, sportsbook
bets and selections, casino spins, sessions, balances and the player
dimension) into point-in-time features, high-value labels, boosted-tree
classifiers and the reports around them.  Every operator takes and returns
Spark DataFrames, so the work runs on the cluster and Catalyst plans it.
"""

from valuecast.session import get_session, work_dir

__all__ = ["get_session", "work_dir"]
