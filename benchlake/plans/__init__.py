"""Benchmark plans for each host: host facts, device settings, parameter sweep and job file."""
