"""Readers and writers for the landing zone, lake layers, snapshots and exports."""
