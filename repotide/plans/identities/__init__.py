"""Identity resolution and company attribution for commit identities (name and email pairs)."""
