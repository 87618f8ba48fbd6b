"""Structured Streaming forms of the jobs: landing-folder sources, idempotent
micro-batch sinks, stateful processors and state inspection."""
