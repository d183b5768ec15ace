"""Committer activity, retention and concentration analyses."""
