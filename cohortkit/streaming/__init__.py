"""Structured Streaming versions of the jobs, for lines that keep arriving.

Each job reads its line table as a file stream, runs until the available input is consumed
(``availableNow``), and keeps its checkpoint and sink under the job folder, so calling the
job again with the same ``out_dir`` resumes without losing or repeating input.
"""
