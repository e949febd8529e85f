"""The change-request stream that keeps the tables current."""
