"""DataFrame-to-DataFrame operators over keyed tables and call feeds."""
