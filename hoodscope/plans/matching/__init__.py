"""Record linkage between listings and health permits, which share no id, and analyses of the matches."""
