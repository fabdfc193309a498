"""Typed models derived from the raw tables: games, move timelines, profiles, activity and sessions."""
