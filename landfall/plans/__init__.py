"""Composed jobs: a landing run and the reports built on it."""
