SELECT title, last_action_at AS bought_at FROM stream_ownership WHERE owned
