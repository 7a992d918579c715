"""Readers and writers: input tables, configs, CSV snapshots, partitioned tables and exports."""
