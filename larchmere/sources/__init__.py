"""Readers and writers: sales CSV, stored leaderboards, class names, image frames."""
