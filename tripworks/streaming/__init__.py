"""User-message stream: producer (flatten, encode, publish) and consumer
(decode, quarantine, keyed upsert) as Structured Streaming jobs."""
