"""Structured Streaming jobs that incrementally update tables as ERP rows arrive.

Rows can arrive days late and must still be processed, so no job uses a watermark. Checkpoints are
stored in the job's output folder, so restarting a job with the same folder resumes it.
"""
