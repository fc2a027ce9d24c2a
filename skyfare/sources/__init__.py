"""Readers and writers: the table folder, the raw archive and the fetcher."""
