"""Customer chat: flatten JSON exports into session and message tables, and analyse them."""
