"""Readers and writers. Every dataset is read with an explicit schema to preserve leading zeros in SKUs."""
