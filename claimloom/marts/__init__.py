"""The claims star schema, the authorization mart and the dashboard built on them."""
