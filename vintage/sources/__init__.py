"""Edges of the jobs: input tables, directory index pages, API payloads, tab-separated
files, landing of raw versions, stored tables and the history store."""
