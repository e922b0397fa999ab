"""Structured Streaming loaders for monthly admission files as they land."""

from roadhealth.streaming.admissions import (
    admission_file_stream,
    incremental_load_admissions,
    read_streamed_admissions,
    read_yearly_counts,
    stream_load_admission_csv,
    stream_load_admissions,
    stream_yearly_counts,
)

__all__ = [
    "admission_file_stream",
    "incremental_load_admissions",
    "read_streamed_admissions",
    "read_yearly_counts",
    "stream_load_admission_csv",
    "stream_load_admissions",
    "stream_yearly_counts",
]
