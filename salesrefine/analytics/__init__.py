"""Business reports and models on the star schema. Each takes a session and a warehouse or raw table directory."""
