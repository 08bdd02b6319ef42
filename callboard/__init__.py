"""callboard: an active-call board for emergency dispatch, built on Spark DataFrames.

The board holds one row per recent, open dispatch call with its address, its
cleaned comment text and the number of units that have arrived. A refresh
collects the calls, comments and unit arrivals of the last minutes, merges
them into the prior board and evicts closed and expired calls. The same
operators run as one batch refresh, a one-pass historical replay or a
Structured Streaming job.
"""

from callboard.config import BoardConfig

__all__ = ["BoardConfig"]
