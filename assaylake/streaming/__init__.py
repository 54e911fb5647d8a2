"""Structured Streaming versions of the lake's jobs, which recover from restarts and never drop late data.

Events can arrive months late, so no job sets a watermark and state is never evicted. Running totals
and the buyers tracked for Gold's counts are kept in Spark's state store. State as large as the events
themselves is kept in lake tables partitioned by event time, so a micro-batch reads only the months it touches.
"""
