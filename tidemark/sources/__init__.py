"""Readers and writers: the topic, the keyed profile table, the analytics table and logs."""
