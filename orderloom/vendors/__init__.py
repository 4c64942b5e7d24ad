"""Vendor analytics: GMV rankings, shipping performance, margins and entity resolution."""
