"""Structured Streaming jobs over landing folders of arriving files.

Each job reads a folder where files land over time, keeps its progress and
state in a checkpoint folder, and appends to a sink table; running it again
with the same checkpoint resumes where it stopped, without loss or repeats.
"""
