"""tidemark: Spark jobs for a feed of JSON user profiles.

Profiles arrive as JSON envelopes on a topic. The jobs here parse and flatten them,
pseudonymise contact details, keep a keyed latest-row-per-user profile table and an
append-only analytics table, and report over both, in batch and in Structured Streaming.
"""

__version__ = "0.1.0"
