"""Text corpus preparation for language models: filtering, deduplication, scanning, archiving and encoding.

Nothing else in turnwise depends on this package.
"""
