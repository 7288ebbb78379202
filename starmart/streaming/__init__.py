"""Streaming jobs that incrementally update tables and reports as new files arrive.

Records may arrive years late, so no job sets a watermark or drops late data. Each job processes the
available input and stops. When restarted on the same warehouse, it resumes from its checkpoint.
"""
