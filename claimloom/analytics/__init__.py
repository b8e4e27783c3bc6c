"""Reports on claims, members, providers and authorizations."""
