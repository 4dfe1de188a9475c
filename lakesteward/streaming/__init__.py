"""Structured Streaming jobs that keep warehouse tables up to date between batch runs.

No job uses a watermark, as rows may arrive months late and must still be processed. Each job returns its started query.
"""
