-- Reference SQL for the operational views, audits and training graph, written
-- independently of the DataFrame code and run by the tests on DuckDB over the
-- same tables. Each statement starts with a "-- name:" line.

-- name: idle_drivers
select e.username, e.driver.licenseID as licenseID, e.driver.successful_trips as successful_trips
from employees e
where e.driver is not null
  and not exists (select 1 from vans v where v.driven_by = e.username);

-- name: removable_products
select p.barcode, p.iname from products p
where not exists (select 1 from contain c where c.barcode = p.barcode);

-- name: removable_vans
select v.id, v.tag, v.located_at, v.driven_by from vans v
where not exists (select 1 from contain c where c.id = v.id and c.tag = v.tag);

-- name: parking_occupancy
select l.label, l.space,
       cast((select count(*) from vans v where v.located_at = l.label) as bigint) as vans,
       cast(l.space - (select count(*) from vans v where v.located_at = l.label) as bigint) as free,
       cast((select count(*) from businesses b where b.location = l.label) as bigint) as businesses,
       cast((select count(*) from delivery_services s where s.home_base = l.label) as bigint) as bases
from locations l;

-- name: payload_utilization
select v.id, v.tag, v.capacity,
       cast(coalesce(sum(c.quantity), 0) as bigint) as packages,
       cast(count(c.barcode) as bigint) as lines,
       cast(coalesce(sum(p.weight * c.quantity), 0) as bigint) as weight,
       cast(coalesce(sum(c.price * c.quantity), 0) as bigint) as value,
       case when v.capacity > 0 then coalesce(sum(c.quantity), 0) / v.capacity end as utilization
from vans v
left join contain c on c.id = v.id and c.tag = v.tag
left join products p on p.barcode = c.barcode
group by v.id, v.tag, v.capacity;

-- name: stock_by_barcode
select c.barcode, v.located_at as location,
       cast(sum(c.quantity) as bigint) as amount,
       cast(count(distinct (c.id, c.tag)) as bigint) as vans,
       min(c.price) as low_price, max(c.price) as high_price
from contain c join vans v on v.id = c.id and v.tag = c.tag
group by c.barcode, v.located_at;

-- name: owner_exposure
select u.username,
       cast(count(f.username) as bigint) as channels,
       cast(coalesce(sum(f.invested), 0) as bigint) as invested,
       cast(count(f.username) - count(f.invested) as bigint) as unknown_amounts,
       min(f.invested_date) as first_date, max(f.invested_date) as last_date,
       cast(coalesce(sum(b.spent), 0) as bigint) as debt
from users u
left join fund f on f.username = u.username
left join businesses b on b.long_name = f.business
where u.is_owner
group by u.username;

-- name: service_staffing
select s.id, s.manager,
       coalesce(exists (select 1 from work_for w where w.username = s.manager and w.id = s.id), false)
         as manager_hired,
       cast((select count(distinct w.username) from work_for w where w.id = s.id) as bigint) as workers,
       cast((select count(*) from vans v where v.id = s.id) as bigint) as vans,
       cast((select count(distinct v.driven_by) from vans v where v.id = s.id) as bigint) as drivers
from delivery_services s;

-- name: top_businesses_by_spend
select cast(row_number() over (order by spent desc, long_name) as bigint) as rank,
       long_name, spent, rating, location
from businesses
order by rank
limit 100;

-- name: service_revenue_rank
with r as (
  select s.id, cast(coalesce((select sum(v.sales) from vans v where v.id = s.id), 0) as bigint) as revenue
  from delivery_services s)
select id, revenue,
       cast(dense_rank() over (order by revenue desc) as bigint) as rank,
       case when sum(revenue) over () <> 0 then revenue / sum(revenue) over () end as share
from r;

-- name: worker_certification_counts
select c as certification, cast(count(distinct username) as bigint) as workers
from (select username, unnest(certifications) as c from employees where worker)
where c is not null
group by c;

-- name: fuel_to_home
select v.id, v.tag, v.located_at, s.home_base, v.fuel,
       case when v.located_at = s.home_base then 0
            when a.label is null or b.label is null then null
            else cast(1 + floor(sqrt(power(b.x_coord - a.x_coord, 2) + power(b.y_coord - a.y_coord, 2))) as bigint)
       end as fuel_home,
       v.fuel - case when v.located_at = s.home_base then 0
            when a.label is null or b.label is null then null
            else cast(1 + floor(sqrt(power(b.x_coord - a.x_coord, 2) + power(b.y_coord - a.y_coord, 2))) as bigint)
       end as spare
from vans v
left join delivery_services s on s.id = v.id
left join locations a on a.label = v.located_at
left join locations b on b.label = s.home_base;

-- name: nearest_service_base
with cand as (
  select b.long_name, s.id,
         case when b.location = s.home_base then 0
              else cast(1 + floor(sqrt(power(h.x_coord - l.x_coord, 2) + power(h.y_coord - l.y_coord, 2))) as bigint)
         end as fuel
  from businesses b
  join locations l on l.label = b.location
  join delivery_services s on true
  join locations h on h.label = s.home_base),
ranked as (
  select *, row_number() over (partition by long_name order by fuel, id) as rn from cand)
select long_name, id, fuel from ranked where rn = 1;

-- name: audit_keys
select 'duplicate_key' as rule, t as table_name, k as key, d || ':' || cast(n as varchar) as detail
from (
  select 'users' as t, username as k, 'username' as d, count(*) as n from users group by username
  union all select 'employees', username, 'username', count(*) from employees group by username
  union all select 'employees', taxID, 'taxID', count(*) from employees group by taxID
  union all select 'employees', driver.licenseID, 'licenseID', count(*) from employees
            where driver.licenseID is not null group by driver.licenseID
  union all select 'locations', label, 'label', count(*) from locations group by label
  union all select 'locations', cast(x_coord as varchar) || '|' || cast(y_coord as varchar), 'x_coord|y_coord', count(*)
            from locations group by x_coord, y_coord
  union all select 'businesses', long_name, 'long_name', count(*) from businesses group by long_name
  union all select 'delivery_services', id, 'id', count(*) from delivery_services group by id
  union all select 'vans', id || '|' || cast(tag as varchar), 'id|tag', count(*) from vans group by id, tag
  union all select 'products', barcode, 'barcode', count(*) from products group by barcode
  union all select 'contain', id || '|' || cast(tag as varchar) || '|' || barcode, 'id|tag|barcode', count(*)
            from contain group by id, tag, barcode
  union all select 'fund', username || '|' || business, 'username|business', count(*) from fund group by username, business
  union all select 'work_for', username || '|' || id, 'username|id', count(*) from work_for group by username, id
  union all select 'trains', trainer || '|' || trainee, 'trainer|trainee', count(*) from trains group by trainer, trainee
) where n > 1;

-- name: audit_roles
select 'driver_and_worker' as rule, 'employees' as table_name, username as key, cast(null as varchar) as detail
from employees where driver is not null and worker
union all
select 'manager_not_worker', 'delivery_services', id, manager from delivery_services s
where manager is not null and not exists (select 1 from employees e where e.username = s.manager and e.worker)
union all
select 'manages_several', 'delivery_services', manager, cast(count(*) as varchar) from delivery_services
where manager is not null group by manager having count(*) >= 2
union all
select 'drives_for_several', 'vans', driven_by, cast(count(distinct id) as varchar) from vans
where driven_by is not null group by driven_by having count(distinct id) >= 2;

-- name: training_chains
with recursive walk(trainee, ancestor, depth) as (
  select trainee, trainer, 1 from trains where trainee <> trainer
  union
  select w.trainee, t.trainer, w.depth + 1
  from walk w join trains t on t.trainee = w.ancestor
  where t.trainer <> w.trainee and w.depth < (select count(*) from trains)
)
select trainee, ancestor, cast(min(depth) as bigint) as depth from walk group by trainee, ancestor;

-- name: state_roundtrip
select 'users' as table_name, cast(count(*) as bigint) as rows from users
union all select 'employees', count(*) from employees
union all select 'locations', count(*) from locations
union all select 'businesses', count(*) from businesses
union all select 'delivery_services', count(*) from delivery_services
union all select 'vans', count(*) from vans
union all select 'products', count(*) from products
union all select 'contain', count(*) from contain
union all select 'fund', count(*) from fund
union all select 'work_for', count(*) from work_for
union all select 'trains', count(*) from trains;

-- name: audit_references
with workers as (select username from employees where worker),
     drivers as (select username from employees where driver is not null),
     owners as (select username from users where is_owner)
select 'dangling_reference' as rule, 'employees' as table_name, username as key, 'username->users' as detail
from employees e where username is not null and not exists (select 1 from users u where u.username = e.username)
union all
select 'dangling_reference', 'businesses', long_name, 'location->locations' from businesses b
where location is not null and not exists (select 1 from locations l where l.label = b.location)
union all
select 'dangling_reference', 'delivery_services', id, 'home_base->locations' from delivery_services s
where home_base is not null and not exists (select 1 from locations l where l.label = s.home_base)
union all
select 'dangling_reference', 'delivery_services', id, 'manager->workers' from delivery_services s
where manager is not null and not exists (select 1 from workers w where w.username = s.manager)
union all
select 'dangling_reference', 'vans', id || '|' || cast(tag as varchar), 'id->delivery_services' from vans v
where id is not null and not exists (select 1 from delivery_services s where s.id = v.id)
union all
select 'dangling_reference', 'vans', id || '|' || cast(tag as varchar), 'driven_by->drivers' from vans v
where driven_by is not null and not exists (select 1 from drivers d where d.username = v.driven_by)
union all
select 'dangling_reference', 'vans', id || '|' || cast(tag as varchar), 'located_at->locations' from vans v
where located_at is not null and not exists (select 1 from locations l where l.label = v.located_at)
union all
select 'dangling_reference', 'contain', id || '|' || cast(tag as varchar) || '|' || barcode, 'id|tag->vans' from contain c
where id is not null and tag is not null and not exists (select 1 from vans v where v.id = c.id and v.tag = c.tag)
union all
select 'dangling_reference', 'contain', id || '|' || cast(tag as varchar) || '|' || barcode, 'barcode->products' from contain c
where barcode is not null and not exists (select 1 from products p where p.barcode = c.barcode)
union all
select 'dangling_reference', 'fund', username || '|' || business, 'username->owners' from fund f
where username is not null and not exists (select 1 from owners o where o.username = f.username)
union all
select 'dangling_reference', 'fund', username || '|' || business, 'business->businesses' from fund f
where business is not null and not exists (select 1 from businesses b where b.long_name = f.business)
union all
select 'dangling_reference', 'work_for', username || '|' || id, 'username->workers' from work_for w
where username is not null and not exists (select 1 from workers k where k.username = w.username)
union all
select 'dangling_reference', 'work_for', username || '|' || id, 'id->delivery_services' from work_for w
where id is not null and not exists (select 1 from delivery_services s where s.id = w.id)
union all
select 'dangling_reference', 'trains', trainer || '|' || trainee, 'trainer->workers' from trains t
where trainer is not null and not exists (select 1 from workers k where k.username = t.trainer)
union all
select 'dangling_reference', 'trains', trainer || '|' || trainee, 'trainee->workers' from trains t
where trainee is not null and not exists (select 1 from workers k where k.username = t.trainee);

-- name: audit_limits
with home as (
  select v.id, v.tag, v.fuel,
         case when v.located_at = s.home_base then 0
              when a.label is null or b.label is null then null
              else cast(1 + floor(sqrt(power(b.x_coord - a.x_coord, 2) + power(b.y_coord - a.y_coord, 2))) as bigint)
         end as needed
  from vans v
  left join delivery_services s on s.id = v.id
  left join locations a on a.label = v.located_at
  left join locations b on b.label = s.home_base)
select 'bad_rating' as rule, 'businesses' as table_name, long_name as key, cast(rating as varchar) as detail
from businesses where rating < 1 or rating > 5
union all
select 'over_capacity', 'vans', v.id || '|' || cast(v.tag as varchar), cast(t.total as varchar) || '/' || cast(v.capacity as varchar)
from vans v join (select id, tag, sum(quantity) as total from contain group by id, tag) t on t.id = v.id and t.tag = v.tag
where t.total > v.capacity
union all
select 'bad_quantity', 'contain', id || '|' || cast(tag as varchar) || '|' || barcode, cast(quantity as varchar)
from contain where quantity <= 0
union all
select 'overfull_location', 'locations', l.label, cast(n.vans as varchar) || '/' || cast(l.space as varchar)
from locations l join (select located_at, count(*) as vans from vans group by located_at) n on n.located_at = l.label
where l.space is not null and n.vans > l.space
union all
select 'cannot_return', 'vans', id || '|' || cast(tag as varchar), cast(fuel as varchar) || '/' || cast(needed as varchar)
from home where needed is not null and needed > fuel;
