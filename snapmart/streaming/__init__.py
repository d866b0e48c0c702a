"""Structured Streaming jobs that keep the lake up to date as rows and corrections arrive.

Rows can arrive months late and must still be processed, so no job sets a watermark. Each job
checkpoints its progress and state in the lake and resumes from that checkpoint on restart.
"""
