"""Restartable batch jobs that keep a warehouse up to date."""
