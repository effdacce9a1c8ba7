"""Live tables that are updated incrementally from streaming deliveries.

There are no watermarks, because corrections can arrive months late and must still be applied. Results are independent
of arrival order and micro-batch size.
"""
