-- The rows of listed with their reason labels.
SELECT *, if(len(earned) > 0, earned, ['Recommended for you']) AS reasons
FROM (SELECT *, list_filter([
          if(rating_score > 0.70, 'Highly rated', NULL),
          if(price_similarity_score > 0.70, 'Matches your price preference', NULL),
          if(cluster_probability_score > 0.60, 'Popular in your preferred cluster', NULL),
          if(popularity_score > 0.75, 'Top seller', NULL),
          if(discount_score > 0.70, 'Great discount available', NULL),
          if(strategy = 'value' AND discount_score > 0.5, 'Best value for money', NULL),
          if(strategy = 'new' AND diversity_score > 0.60, 'New arrival', NULL),
          if(strategy = 'diverse', 'Broadens your product mix', NULL)], lambda label: label IS NOT NULL) AS earned
      FROM listed)
