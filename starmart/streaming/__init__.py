"""Streaming equivalents of the daily batch loads.

These jobs use no event-time watermark, so late data is never dropped. Results do not depend on
micro-batch boundaries, arrival order or restarts.
"""
