"""Marketplace order fulfilment: backlog, ageing and owner reporting."""
