"""The landing table read as a stream: decoded-response upserts and report refresh."""
