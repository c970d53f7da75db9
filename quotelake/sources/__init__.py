"""Readers: declared-schema tables (``tables``), snapshot and listing scans over landed rows
(``snapshots``, ``listings``), raw landed files (``landing``) and the market seed (``markets``)."""
