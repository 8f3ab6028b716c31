"""Incremental reports over streamed shop tables, restartable from their checkpoints.

Repeated rows are dropped by Structured Streaming's own de-duplication state, and orders meet
their lines in a stream-stream join whose state keeps both sides, so a line may arrive long
before or after its order. With no watermark nothing is ever dropped as late; the price is
state that grows with the distinct rows seen, which belongs in the RocksDB state store on a
cluster (see ``salescope.session.RECOMMENDED_CONF``).
"""

from salescope.streaming.churn_alerts import churn_alerts_result, start_churn_alerts
from salescope.streaming.monthly_revenue import monthly_revenue_result, start_monthly_revenue
from salescope.streaming.status_mix import start_status_mix, status_mix_result
from salescope.streaming.streams import stream_path, stream_table

__all__ = ["churn_alerts_result", "monthly_revenue_result", "start_churn_alerts", "start_monthly_revenue", "start_status_mix", "status_mix_result", "stream_path", "stream_table"]
