"""Streaming tables that are updated incrementally as files arrive.

Each table stores its data and its streaming checkpoint under one root directory. Restarting with the same root
resumes from the checkpoint without losing or duplicating rows.
"""
