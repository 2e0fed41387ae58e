"""Structured Streaming loads with checkpointed progress.

Each load reads newly landed files once, keeps its progress in a checkpoint
folder and writes every micro-batch with insert-if-absent, so a restart
resumes where it stopped and a replayed batch adds nothing.
"""
