"""Run planning and preflight checks that identify blockers before any data is written."""
