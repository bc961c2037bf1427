"""Structured Streaming: feed sources, stateful stages and bounded replays."""
