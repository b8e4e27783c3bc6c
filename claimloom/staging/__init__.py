"""Staging layer: parse raw payloads into typed, merged tables and quarantine rows without keys."""
